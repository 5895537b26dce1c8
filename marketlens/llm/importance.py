"""Documents drawn by how much they look like a target, by importance resampling.

Features are runs of words, hashed to buckets. A bucket's gain is the logarithm
of its share in the target over its share in all documents, and a document's
weight is the sum of its features' gains. With a fixed random number for each
document added (of the Gumbel distribution), the highest scores are a draw
without replacement in proportion to the weights.

Lines repeat a lot: licences, menus, whole copies of documents. Texts are
therefore cut into lines, and the features of each different line are found
once, stored, and counted as often as the line occurs. Runs of words that go
over the end of a line belong to a document, not to a line, and are added apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import text_or_empty, with_row_key
from marketlens.plans.common import work_dir

# Lower-cases A-Z and leaves digits, letters and all bytes of other characters;
# every other byte becomes a space.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    """The words of a text: runs of ASCII digits and letters and of all other characters beyond ASCII."""
    return text.encode().translate(_WORDS).split()


def runs(words: list[bytes], longest: int) -> Iterator[bytes]:
    """All runs of 1 to ``longest`` neighbouring words, joined by a space."""
    yield from words
    for size in range(2, longest + 1):
        yield from (b" ".join(words[k : k + size]) for k in range(len(words) - size + 1))


def crossing_runs(text: str, longest: int) -> Iterator[bytes]:
    """Runs of up to ``longest`` words that begin in one line and end in a later one."""
    before: list[bytes] = []
    for line in text.split("\n"):
        words = words_of(line)
        for last, _ in enumerate(words[: longest - 1]):
            for earlier in range(1, min(len(before), longest - last - 1) + 1):
                yield b" ".join(before[-earlier:] + words[: last + 1])
        before = (before + words[-longest:])[-(longest - 1) :]


def _buckets(features: Iterator[bytes], buckets: int) -> np.ndarray:
    return (np.fromiter(map(crc32, features), np.uint32) % buckets).astype(np.int32)


def _features(text: Column, longest: int, buckets: int, crossing: bool) -> Column:
    """Column of (words, features): a text's number of words and its features'
    buckets; those within a line, or those that go over the end of one."""
    kind = pa.struct([("words", pa.int64()), ("features", pa.list_(pa.int32()))])

    @F.arrow_udf("struct<words: long, features: array<int>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            if crossing:
                rows.append((0, _buckets(crossing_runs(text.as_py(), longest), buckets)))
            else:
                words = words_of(text.as_py())
                rows.append((len(words), _buckets(runs(words, longest), buckets)))
        columns = [pa.array([w for w, _ in rows], pa.int64()), pa.array([f for _, f in rows], pa.list_(pa.int32()))]
        return pa.StructArray.from_arrays(columns, fields=list(kind))

    return found(text)


def _parts(docs: DataFrame, text_col: str) -> DataFrame:
    """One row per line of each document: __row, first (of its document) and line."""
    lines = F.posexplode(F.split(text_or_empty(text_col), "\n", -1)).alias("number", "line")
    return docs.select("__row", lines).select("__row", (F.col("number") == 0).alias("first"), "line")


def line_features(docs: DataFrame, text_col: str, longest: int, buckets: int) -> DataFrame:
    """The different lines of all documents, stored: key, words, features and
    times (how often the line occurs)."""
    lines = docs.select(F.explode(F.split(text_or_empty(text_col), "\n", -1)).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("times"))
    lines = lines.select(_key("line"), "times", _features(F.col("line"), longest, buckets, False).alias("__f"))
    return _stored(lines.select("key", "times", "__f.*"), "importance_lines")


def _key(line: str) -> Column:
    return F.unhex(F.md5(line)).alias("key")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written once to the shared folder and read back."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def bucket_counts(parts: list[DataFrame], buckets: int) -> np.ndarray:
    """How many features of all ``parts`` (features, times) fall into each bucket.

    What reaches the driver has one row per bucket, whatever the input."""
    counts = np.zeros(buckets, np.int64)
    for part in parts:
        spread = part.select(F.explode("features").alias("bucket"), "times")
        for bucket, times in spread.groupBy("bucket").agg(F.sum("times")).collect():
            counts[bucket] += times
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that
    in the source, rounded down; every bucket counts once more in both."""
    many, few = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = (((t + 1.0) * many) / ((s + 1.0) * few) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weight(features: Column, gain: np.ndarray) -> Column:
    """Column of the sum of the features' gains."""

    @F.arrow_udf("long")
    def weights(found: pa.Array) -> pa.Array:
        ends = np.cumsum(pc.list_value_length(found).to_numpy(zero_copy_only=False))
        sums = np.concatenate([[0], np.cumsum(gain[found.flatten().to_numpy()])])
        return pa.array(np.diff(sums[ends], prepend=0), pa.int64())

    return weights(features)


def _luck(id_col: str, seed: int) -> Column:
    """Thousandths of a number of the Gumbel distribution, fixed for each id and seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296))).cast("long")


def _ranked(rows: DataFrame, percent: int) -> DataFrame:
    """Adds rank: the place by score of the best ``percent`` of all eligible rows.

    Rows are sorted into ranges, which are stored; a row's rank is its place in
    its range after all rows of the ranges before. No task sees all rows."""
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col("id").asc()]
    ranged = _stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "importance_ranges")
    sizes = ranged.groupBy("part").agg(F.count_if("eligible").alias("size"))
    # One row per range.
    sizes = sizes.select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"), F.sum("size").over(Window.partitionBy()).alias("all")
    )
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    drawn = F.col("eligible") & (F.col("place") <= F.floor(F.col("all") * percent / 100))
    return ranged.join(F.broadcast(sizes), "part").withColumn("place", place).withColumn("rank", F.when(drawn, F.col("place")).cast("long"))


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    longest: int = 1,
    buckets: int = 10_000,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """One row per document: ``id_col``, n_features, weight, score and rank.

    ``percent`` of the documents with ``least_words`` words or more are drawn,
    those with the highest scores, of equals the smaller id; rank counts them
    from 1 and is null for all others. Features are runs of 1 to ``longest`` words.

    Null and empty texts have no features and weight 0. Rows that repeat are
    documents of their own with the same score. An empty table gives an empty
    result, and with an empty target only what is rare in all documents counts for more.
    """
    rows = with_row_key(docs, id_col, text_col).select("__row", F.col(text_col).alias("__text"))
    lines = line_features(rows, "__text", longest, buckets)
    wanted = line_features(target, target_text_col, longest, buckets)
    source, aim = [lines], [wanted]
    crossing = None
    if longest > 1:

        def over_lines(texts: DataFrame, column: str, *keep: str) -> DataFrame:
            found = _features(text_or_empty(column), longest, buckets, True).alias("__f")
            return texts.select(*keep, found).select(*keep, "__f.features", F.lit(1).cast("long").alias("times"))

        crossing = _stored(over_lines(rows, "__text", "__row"), "importance_crossings")
        source.append(crossing)
        aim.append(over_lines(target, target_text_col))
    gain = gains(bucket_counts(source, buckets), bucket_counts(aim, buckets))

    weighed = lines.select("key", "words", F.size("features").cast("long").alias("n"), _weight(F.col("features"), gain).alias("weight"))
    found = _parts(rows, "__text").select("__row", "first", _key("line")).join(weighed, "key", "left")
    found = found.select("__row", "first", "words", "n", "weight")
    if crossing is not None:
        over = crossing.select("__row", F.lit(False), F.lit(0), F.size("features"), _weight(F.col("features"), gain))
        found = found.union(over)
    sums = [F.sum(c).alias(c) for c in ("words", "n", "weight")]
    scored = found.groupBy("__row").agg(F.count_if("first").alias("copies"), *sums)
    # Equal rows were added up together.
    each = [(F.expr(f"{c} div copies")).alias(c) for c in ("words", "n", "weight")]
    scored = scored.select(F.col("__row.id").alias("id"), *each, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    scored = scored.select(
        "id", F.col("n").alias("n_features"), "weight", (F.col("weight") + _luck("id", seed)).alias("score"),
        (F.col("words") >= least_words).alias("eligible"),
    )
    return _ranked(scored, percent).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
