"""Importance resampling against plain Python over whole texts."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from marketlens.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def features(text, longest, buckets):
    words = WORD.findall((text or "").translate(LOWER))
    found = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(f.encode()) % buckets for f in found]


def by_hand(docs, target, longest, buckets, percent, least):
    known = [(number, *features(text, longest, buckets)) for number, text in docs]
    source = collections.Counter(b for _, _, found in known for b in found)
    aim = collections.Counter(b for text in target for b in features(text, longest, buckets)[1])
    many, few = source.total() + buckets, aim.total() + buckets
    rows = []
    for number, words, found in known:
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * many / ((source[b] + 1) * few))) for b in found)
        drawn = int(hashlib.sha256(f"2024:{number}".encode()).hexdigest()[:8], 16)
        luck = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        rows.append([number, len(found), weight, weight + luck, None, words])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = place
    return collections.Counter(tuple(r[:5]) for r in rows)


def made_up(count):
    pick = random.Random(2)
    lines = [" ".join(pick.choices(["Red", "blue", "Übel", "x1", "a-b", "Kelvin", "7"], k=pick.randint(0, 6))) for _ in range(40)]
    texts = ["\n".join(pick.choices(lines, k=pick.randint(1, 9))) for _ in range(count)]
    return [(k, t) for k, t in enumerate([None, "", "\n\n", "one\ntwo\nthree\nfour", "word " * 50_000, *texts])]


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_weights_and_draw(spark, longest):
    docs = made_up(120)
    docs += docs[:9] + [(7, "another text under a known id")]
    target = ["red red blue\nx1", None, "", "x1 x1 one two"]
    table = spark.createDataFrame([(n, t, 1, "k") for n, t in docs], "doc_id long, text string, weight int, key string")
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.importance_sample(table, aim, longest=longest, buckets=50, percent=30, least_words=5)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    got = collections.Counter(tuple(r) for r in found.collect())
    want = by_hand(docs, target, longest, 50, 30, 5)
    assert got == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c"), (None, None)], "doc_id long, text string")
    assert importance.importance_sample(none, some).count() == 0
    rows = importance.importance_sample(some, none, least_words=1, percent=100).collect()
    assert sorted((r.n_features, r.rank) for r in rows if r.rank) == [(3, 1)] and len(rows) == 2
