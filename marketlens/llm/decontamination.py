"""Passages of a benchmark found in documents by spaced-seed hashing.

A seed is a mask over neighbouring words; the words at its gaps are ignored,
so a seed still matches when one of those was replaced. The hashes of a
document's words under each mask are looked up among those of the benchmark.
Each hit puts a benchmark item against a place in the document, and the two
are then compared word by word.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from marketlens.llm.hashing import WORD_PATTERN, mix, word_hashes
from marketlens.llm.tables import with_row_key, without_rows

#: Masks of five words each; "1" marks the words that count.
SEEDS = ("11111", "1101011", "111000101", "1010110001")


# So many hits are looked at together.
_HITS = 1 << 20
# Keeps places before a document's first word above zero.
_SHIFT = 1 << 31


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """One hash for each place where the mask fits into the words."""
    places = len(words) - len(mask) + 1
    total = np.full(max(0, places), len(mask), np.uint64)
    for k, counts in enumerate(mask):
        if counts == "1" and places > 0:
            total = total * np.uint64(0x100000001B3) + words[k : k + places]
    return mix(total)


@functools.cache
def masks_for(words: int, similarity: float) -> tuple[str, ...]:
    """The masks by which an item of so many words is looked up.

    Items no longer than the longest seed may match at ``similarity`` without
    matching any seed; each such pattern of equal words is a mask of its own.
    """
    if not 0 < words <= max(map(len, SEEDS)):
        return SEEDS
    least = max(1, math.ceil(similarity * words - 1e-9))
    missed = set()
    for kept in itertools.combinations(range(words), least):
        starts = ((seed, at) for seed in SEEDS for at in range(words - len(seed) + 1))
        if not any(all(at + k in kept for k, c in enumerate(seed) if c == "1") for seed, at in starts):
            missed.add("".join("01"[k in kept] for k in range(words)).strip("0"))
    return (*SEEDS, *sorted(missed))


@dataclass
class SeedIndex:
    """A block of benchmark items: their words, and where each mask's hashes occur."""

    ids: list
    words: list[np.ndarray]
    masks: list[str]
    hashes: list[np.ndarray]
    places: list[np.ndarray]

    @classmethod
    def build(cls, items: list[tuple], similarity: float) -> SeedIndex:
        index = cls([i for i, _ in items], [word_hashes(text) for _, text in items], [], [], [])
        masks = [masks_for(len(w), similarity) for w in index.words]
        index.masks.extend(dict.fromkeys(itertools.chain(SEEDS, *masks)))
        for mask in index.masks:
            found = [seed_hashes(w if mask in own else w[:0], mask) for w, own in zip(index.words, masks)]
            hashes = np.concatenate([np.zeros(0, np.uint64), *found])
            places = [(item, place) for item, f in enumerate(found) for place in range(len(f))]
            order = np.argsort(hashes, kind="stable")
            index.hashes.append(hashes[order])
            index.places.append(np.array(places, np.int64).reshape(-1, 2)[order])
        return index

    def alignments(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, place in the document of the item's first word) of every hit, by item and place."""
        found = [np.zeros(0, np.int64)]
        for mask, hashes, places in zip(self.masks, self.hashes, self.places):
            own = seed_hashes(words, mask)
            if not len(own) or not len(hashes):
                continue
            first = np.searchsorted(hashes, own)
            hits = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == own)
            first, counts = first[hits], np.searchsorted(hashes, own[hits], side="right") - first[hits]
            # A phrase that repeats on both sides hits many times, mostly with the same alignments.
            for part in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(np.cumsum(counts) // _HITS)) + 1):
                ends = np.cumsum(counts[part])
                if not len(part):
                    continue
                place = np.arange(ends[-1]) + np.repeat(first[part] - ends + counts[part], counts[part])
                item, within = places[place].T
                found.append(np.unique((item << 32) + np.repeat(hits[part], counts[part]) - within + _SHIFT))
        for key in np.unique(np.concatenate(found)).tolist():
            yield key >> 32, (key & 0xFFFFFFFF) - _SHIFT

    def leaks(self, text: str | None, similarity: float, least_words: int) -> list[dict]:
        words = word_hashes(text)
        best: dict[int, dict] = {}
        for item, shift in self.alignments(words):
            known = self.words[item]
            low, high = max(0, -shift), min(len(known), len(words) - shift)
            same = words[low + shift : high + shift] == known[low:high]
            start, end = 0, len(same)
            if same.sum() < similarity * len(known):
                run = _best_run(same, similarity, least_words)
                if run is None:
                    continue
                start, end = run
            matched = int(same[start:end].sum())
            if item not in best or matched > best[item]["matched_words"]:
                best[item] = {
                    "item_id": self.ids[item],
                    "first_word": low + shift + start,
                    "words": end - start,
                    "matched_words": matched,
                    "similarity": matched / (end - start),
                }
        return [best[i] for i in sorted(best)]


def _best_run(same: np.ndarray, similarity: float, least_words: int) -> tuple[int, int] | None:
    """Of the stretches of ``least_words`` or more with a share of matches of at
    least ``similarity``, the one with the most matches over what that asks for."""
    if len(same) < least_words:
        return None
    gain = np.concatenate([[0.0], np.cumsum(np.where(same, 1 - similarity, -similarity))])
    over = gain[least_words:] - np.minimum.accumulate(gain[: len(gain) - least_words])
    last = int(np.argmax(over))
    # Sums of shares are off by rounding.
    if over[last] < -1e-9:
        return None
    return int(np.argmin(gain[: last + 1])), last + least_words


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, similarity: float, block_chars: int) -> Iterator[SeedIndex]:
    """The benchmark in blocks of about ``block_chars`` characters, one at a time."""
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield SeedIndex.build(sorted((tuple(r) for r in rows), key=str), similarity)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = 0.8,
    least_words: int = 13,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """One row per document and benchmark item that it repeats: ``id_col``,
    item_id (benchmark_item_id if the documents' own is called item_id),
    first_word, words, matched_words, similarity.

    An item is repeated when at least ``similarity`` of its words stand in
    the document in their places, or when a stretch of ``least_words`` words
    or more does so. Short items count too, down to a single word. Null and
    empty texts repeat nothing.

    The benchmark is the query set: it is taken in blocks of bounded size,
    each sent to the tasks that read the documents, so documents are never
    shuffled. Each block reads the documents once.
    """
    leak = T.StructType().add("item_id", benchmark.schema[item_id_col].dataType)
    leak.add("first_word", "integer").add("words", "integer").add("matched_words", "integer").add("similarity", "double")
    arrow = to_arrow_type(T.ArrayType(leak))

    def leaks_in(index: SeedIndex) -> Column:
        @F.arrow_udf(T.ArrayType(leak))
        def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array([index.leaks(t.as_py(), similarity, least_words) for t in texts], arrow)

        return leaks(F.col(text_col))

    found = None
    for index in _blocks(benchmark, item_id_col, item_text_col, similarity, block_chars):
        rows = docs.select(F.col(id_col), F.explode(leaks_in(index)).alias("__leak"))
        names = [id_col, "benchmark_item_id" if id_col == "item_id" else "item_id", *leak.names[1:]]
        rows = rows.select(id_col, "__leak.*").toDF(*names)
        found = rows if found is None else found.union(rows)
    return found


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_text_col: str = "text",
    least_item_words: int = 5,
) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item. Another
    text under the same id stays.

    Items of fewer than ``least_item_words`` words, such as a name that is the
    answer to a question, stand in many documents that have nothing to do with
    the benchmark. They drop none; :func:`find_leaks` reports them.
    """
    items = benchmark.where(F.regexp_count(item_text_col, F.lit(WORD_PATTERN)) >= least_item_words)
    rows = with_row_key(docs, id_col, text_col)
    return without_rows(rows, find_leaks(rows, items, "__row", text_col, item_text_col=item_text_col), "__row").drop("__row")
