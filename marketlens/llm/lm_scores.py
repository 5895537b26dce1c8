"""How much more a text looks like a target corpus than like all documents.

Two word-pair models with the same vocabulary and the same smoothing are
counted, one over the target corpus and one over all documents. A document's
score is the mean over its words of the loss under the first less the loss
under the second: the lower, the closer to the target.

Every word and every pair has a count of its own, kept under a 64-bit hash.
The counts grow with the documents and never meet in one place: documents are
dealt into blocks, each block sends what it has counted to ranges of the
hashes, and each range adds up and answers every block with the totals of the
block's own words and pairs. A pair found everywhere is thus sent once a block.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.hashing import mix, word_hashes
from marketlens.llm.labels import held_out

#: Even small tables are dealt into so many blocks, to keep all tasks busy.
_LEAST_BLOCKS = 64
_SMOOTHING = 20.0
_COUNTED = "range int, block int, keys binary, background binary, target binary"
_TOTALS = "block int, range int, background binary, target binary, vocabulary long, words long, target_words long"


def word_and_pair_keys(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's words, which are odd, and of its pairs of neighbours, which are even."""
    words = word_hashes(text, signs=True)
    pairs = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    return words | np.uint64(1), pairs & ~np.uint64(1)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers with their first bytes together, then their second bytes
    and so on, which compresses well where most are small."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _joined(arrays: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *arrays])


def _read_block(rows: pa.Table) -> tuple[pa.Table, list[tuple[np.ndarray, np.ndarray]], list[bool]]:
    """A block's documents, their keys, and which of them are in the target."""
    docs = rows.filter(rows["document"])
    labelled = rows.filter(pc.invert(rows["document"]))["id"].combine_chunks()
    own = pc.is_in(docs["id"], value_set=labelled).to_pylist()
    return docs, [word_and_pair_keys(text.as_py()) for text in docs["text"]], own


def _loss(one: np.ndarray, two: np.ndarray, total: float, vocabulary: int) -> float:
    """Mean loss per word, from the counts of a text's words and pairs."""
    alone = (one + 0.5) / (total + 0.5 * vocabulary)
    after = (two + _SMOOTHING * alone[1:]) / (one[:-1] + _SMOOTHING)
    return -(np.log(alone[0]) + np.log(after).sum()) / len(one)


def _times(places: np.ndarray) -> np.ndarray:
    """How often each element occurs among all."""
    _, place, times = np.unique(places, return_inverse=True, return_counts=True)
    return times[place]


def corpus_counts(rows: DataFrame, range_bits: int) -> DataFrame:
    """The totals of every block's words and pairs, in the order of their hashes.

    ``rows`` are those of documents and target labels, with their block. Rows
    of block -1 hold the number of different words and of all words.
    """
    shift = np.uint64(64 - range_bits)

    def count_block(block: pa.Table) -> pa.Table:
        _, texts, own = _read_block(block)
        keys, times = np.unique(_joined(k for both in texts for k in both), return_counts=True)
        wanted, wanted_times = np.unique(_joined(k for both, o in zip(texts, own) if o for k in both), return_counts=True)
        target = np.zeros(len(keys), np.int64)
        target[np.searchsorted(keys, wanted)] = wanted_times
        ranges, starts = np.unique(keys >> shift, return_index=True)
        number = block["block"][0].as_py()
        found = []
        for k, low, high in zip(ranges.tolist(), starts, [*starts[1:], len(keys)]):
            steps = np.diff(keys[low:high], prepend=np.uint64(k) << shift)
            found.append((k, number, pack(steps), pack(times[low:high]), pack(target[low:high])))
        return _table(found, _COUNTED)

    def add_up(pieces: pa.Table) -> pa.Table:
        number = pieces["range"][0].as_py()
        first = np.uint64(number) << shift
        keys = [np.cumsum(unpack(steps.as_py()), dtype=np.uint64) + first for steps in pieces["keys"]]
        known, place = np.unique(_joined(keys), return_inverse=True)
        totals = []
        for name in ("background", "target"):
            counts = _joined(unpack(c.as_py()) for c in pieces[name])
            totals.append(np.bincount(place, counts, len(known)).astype(np.int64))
        word = (known & np.uint64(1)).astype(bool)
        found = [(-1, number, None, None, int(word.sum()), *(int(t[word].sum()) for t in totals))]
        ends = np.cumsum([len(k) for k in keys])
        for block, end, own in zip(pieces["block"].to_pylist(), ends, keys):
            mine = place[end - len(own) : end]
            found.append((block, number, *(pack(t[mine]) for t in totals), None, None, None))
        return _table(found, _TOTALS)

    return rows.groupBy("block").applyInArrow(count_block, _COUNTED).groupBy("range").applyInArrow(add_up, _TOTALS)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.table({name: pa.array([r[k] for r in rows], kinds[kind]) for k, (name, kind) in enumerate(fields)})


def score_block(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """The losses of a block's documents.

    Each document is scored without its own words and pairs in either model, so
    that it isn't close to a corpus because it is part of it.
    """
    docs, texts, own = _read_block(rows)
    _, place = np.unique(_joined(k for both in texts for k in both), return_inverse=True)
    counts = counts.sort_by("range")
    background, target = (_joined(unpack(c.as_py()) for c in counts[name]).astype(np.int64) for name in ("background", "target"))
    vocabulary, total, target_total = (counts[n][0].as_py() if len(counts) else 0 for n in ("vocabulary", "words", "target_words"))
    found, start = [], 0
    for (words, pairs), mine in zip(texts, own):
        n, end = len(words), start + len(words) + len(pairs)
        word, pair = place[start : start + n], place[start + n : end]
        start = end
        if not n:
            found.append((0, None, None))
            continue
        own_words, own_pairs = _times(word), _times(pair)
        target_loss = _loss(target[word] - own_words * mine, target[pair] - own_pairs * mine, target_total - n * mine, vocabulary)
        found.append((n, target_loss, _loss(background[word] - own_words, background[pair] - own_pairs, total - n, vocabulary)))
    kinds = {"words": pa.int64(), "target_loss": pa.float64(), "background_loss": pa.float64()}
    return pa.table({"id": docs["id"]} | {n: pa.array([r[k] for r in found], t) for k, (n, t) in enumerate(kinds.items())})


def cross_entropy_difference(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    block_chars: int = 6 << 20,
) -> DataFrame:
    """One row per document: ``id_col``, words, target_loss, background_loss
    and difference (the first less the second).

    The target corpus is every document labelled 1 whose label isn't held
    out; the background is every document. Texts without words have null
    losses; an empty table gives an empty result.
    ``block_chars`` is about how much text a task holds at a time.
    """
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    blocks = max(_LEAST_BLOCKS, chars // block_chars)
    good = labels.where((F.col(label_col) == 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
    good = good.select(F.col(id_col).alias("id"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(True).alias("document"))
    rows = rows.union(good.select("id", F.lit(None).cast("string"), F.lit(False)))
    # Labels go where their documents go; documents without an id are dealt out by their text.
    dealt = F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id"))
    rows = rows.withColumn("block", F.pmod(dealt, F.lit(blocks)).cast("int"))

    counts = corpus_counts(rows, int(blocks).bit_length())
    sums = counts.where("block = -1").agg(*[F.sum(n).alias(n) for n in ("vocabulary", "words", "target_words")])
    counts = counts.where("block >= 0").select("block", "range", "background", "target").crossJoin(F.broadcast(sums))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType)])
    schema = schema.add("words", "long").add("target_loss", "double").add("background_loss", "double")
    scored = rows.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score_block, schema)
    scored = scored.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)).withColumnRenamed("id", id_col)
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
