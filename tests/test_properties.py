"""Randomized checks against plain-Python brute force."""

from __future__ import annotations

import collections
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.operators import skew_safe_join
from marketlens.plans import words

KEYS = st.one_of(st.none(), st.integers(0, 4))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    left=st.lists(st.tuples(KEYS, st.sampled_from(["a", "b", "c"])), max_size=40),
    right=st.lists(st.tuples(KEYS, st.sampled_from(["x", "y"])), max_size=20),
    how=st.sampled_from(["inner", "left"]),
    chunk=st.integers(1, 4),
)
def test_skew_safe_join_random(spark, left, right, how, chunk):
    lf = spark.createDataFrame(left, "k int, lv string")
    rf = spark.createDataFrame(right, "k int, rv string")
    got = skew_safe_join(lf, rf, "k", how, pairs_per_task=2, chunk_rows=chunk)
    expected = collections.Counter()
    for lk, lv in left:
        matches = [rv for rk, rv in right if lk is not None and rk == lk]
        for rv in matches or ([None] if how == "left" else []):
            expected[(lk, lv, rv)] += 1
    assert collections.Counter(tuple(r) for r in got.collect()) == expected


# Made-up text drawn from ASCII letters, digits, punctuation, accented,
# Cyrillic and full-width letters, the Kelvin sign and white space.
ALPHABET = "abcXYZ019 '-_\tàéïЖжЯＡｂK̆"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=15))
def test_prefix_counts_random(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    ascii_expected = collections.Counter(
        w[:3].lower() for x in lines for w in re.findall(r"[A-Za-z]+", x) if len(w) >= 3
    )
    got = {r.prefix: r.cnt for r in words.prefix_count(df).collect()}
    assert got == dict(ascii_expected)
    letters = collections.Counter()
    for x in lines:
        for w in re.findall(r"[^\W\d_]+", x):
            w = w.lower()
            if len(w) >= 3:
                letters[w[:3]] += 1
    got_u = {r.prefix: r.cnt for r in words.prefix_count_unicode(df).collect()}
    assert got_u == dict(letters)
