"""An equi-join that stays balanced when one key, or one group of identical
rows, holds a large share of either side.

A plain shuffle join sends every row of a key to one task, which must then
emit all pairs of that key's rows. :func:`skew_safe_join` bounds the pairs
per task instead:

1. Both sides are counted per group of keys, and then per key in those groups
   only that may hold a heavy one, so a task never keeps a count for every key
   (partial aggregates: one row per group and task crosses the network). A key
   with l rows on the left and r on the right makes l x r pairs; keys with more
   than ``pairs_per_task`` are split, on the side or sides that hold the rows.
2. Rows of all other keys, and rows without a partner, are joined as they are.
   If no key is heavy, that is all. Few heavy keys are sent to all tasks, so
   that no row is moved only to find out whether its key is one of them.
3. Rows of split keys are collapsed into distinct rows with a multiplicity,
   in chunks of at most ``chunk_rows`` copies, so a group of identical rows
   becomes many small rows. A hash of their content (deterministic, so that a
   task repeated after an executor loss agrees with the first) deals them to
   their side's splits; each row is copied once per split of the other side.
4. Rows are joined on key and splits, and chunks are expanded back to one row
   per original pair.

Every pair of matching rows is produced exactly once; nothing is sampled or
capped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.lineage import cut_lineage

#: Up to so many heavy keys, of 24 bytes each beside the key, are sent to all tasks.
BROADCAST_KEYS = 100_000

#: Keys are first counted in so many groups, however many keys there are.
KEY_GROUPS = 1 << 20

_COPIES = "__copies"
_RCOPIES = "__rcopies"
_CHUNK = "__chunk"
_LSPLITS, _RSPLITS = "__lsplits", "__rsplits"
_LSPLIT, _RSPLIT = "__lsplit", "__rsplit"


def _chunked(df: DataFrame, cols: list[str], chunk_rows: int) -> DataFrame:
    """Distinct rows (``cols`` and the numbers of splits) with their
    multiplicity, in chunks of at most ``chunk_rows`` copies: adds __chunk
    and __copies."""
    counted = df.groupBy(*cols, _LSPLITS, _RSPLITS).agg(F.count(F.lit(1)).alias(_COPIES))
    n_chunks = F.ceil(F.col(_COPIES) / F.lit(chunk_rows)).cast("int")
    exploded = counted.select("*", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias(_CHUNK))
    rest = F.col(_COPIES) - F.col(_CHUNK).cast("long") * chunk_rows
    return exploded.withColumn(_COPIES, F.least(F.lit(chunk_rows).cast("long"), rest))


def _dealt(df: DataFrame, cols: list[str], own: tuple[str, str], other: tuple[str, str]) -> DataFrame:
    """Each row in one of its own side's splits, and in all of the other side's."""
    content = [F.col(c) for c in cols] + [F.col(_CHUNK)]
    return df.withColumn(own[1], F.pmod(F.xxhash64(*content), F.col(own[0]))).withColumn(
        other[1], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other[0]) - 1))
    )


def split_keys(left: DataFrame, right: DataFrame, key: str, pairs_per_task: int) -> DataFrame | None:
    """Keys that make more than ``pairs_per_task`` pairs, with the number of
    splits of either side that keeps each combination near that many; None if
    no group of keys makes so many."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).alias("__group")
    rows = left.select(key, one.alias("__l"), none.alias("__r")).union(right.select(key, none, one))
    rows = rows.where(F.col(key).isNotNull()).select("*", group)
    pairs = F.col("__l").cast("double") * F.col("__r")

    def heavy_by(column: str) -> DataFrame:
        counted = rows.groupBy(column).agg(F.sum("__l").alias("__l"), F.sum("__r").alias("__r"))
        return counted.where(pairs > pairs_per_task)

    # A key makes no more pairs than its group would as a single key.
    groups = heavy_by("__group").select("__group").limit(BROADCAST_KEYS + 1).collect()
    if not groups:
        return None
    if len(groups) <= BROADCAST_KEYS:
        rows = rows.join(F.broadcast(left.sparkSession.createDataFrame(groups, "__group long")), "__group", "left_semi")
    heavy = heavy_by(key).withColumn(_RSPLITS, F.ceil(F.col("__r") / F.lit(math.sqrt(pairs_per_task))))
    lsplits = F.ceil(pairs / F.lit(float(pairs_per_task)) / F.col(_RSPLITS))
    return heavy.select(key, lsplits.cast("long").alias(_LSPLITS), F.col(_RSPLITS).cast("long"))


def _repeat(copies: Column, alias: str) -> Column:
    return F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias(alias)


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    pairs_per_task: int = 10_000_000,
    chunk_rows: int = 1_000,
    partitions: int | None = None,
    most_pairs: int | None = None,
) -> DataFrame:
    """Equi-join of ``left`` and ``right`` on column ``key`` (``inner`` or
    ``left``), balanced against heavy keys and groups of identical rows on
    either side.

    Returns the columns of ``left`` followed by the other columns of
    ``right``: one row per matching pair of input rows and, for ``left``,
    one row with NULLs for each unmatched left row.

    ``partitions`` is for callers that know how many pairs to expect: keys that
    aren't heavy are then joined in at least so many partitions. Otherwise Spark
    chooses. ``most_pairs`` is for callers that know how many pairs a key makes at
    most: if a task may make so many, keys aren't counted.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    lcols = list(left.columns)
    rcols = [c for c in right.columns if c != key]
    clash = set(lcols) & set(rcols)
    if clash:
        raise ValueError(f"columns on both sides besides the key: {sorted(clash)}")

    def plain_join(some: DataFrame, others: DataFrame) -> DataFrame:
        if partitions:
            some, others = some.repartition(partitions, key), others.repartition(partitions, key)
        return some.join(others, key, how).select(*lcols, *rcols)

    counted = most_pairs is None or most_pairs > pairs_per_task
    heavy = split_keys(left, right, key, pairs_per_task) if counted else None
    found = heavy.limit(BROADCAST_KEYS + 1).collect() if heavy else []
    if not found:
        return plain_join(left, right)
    if len(found) <= BROADCAST_KEYS:
        heavy = F.broadcast(heavy.sparkSession.createDataFrame(found, heavy.schema))
    else:
        heavy = cut_lineage(heavy)
    ltag = left.join(heavy, key, "left")
    rtag = right.select(key, *rcols).join(heavy, key, "left")
    light = F.col(_LSPLITS).isNull()
    plain = plain_join(ltag.where(light).select(*lcols), rtag.where(light).select(key, *rcols))

    # A heavy key has rows on both sides, so an inner join serves both kinds.
    lhot = _dealt(_chunked(ltag.where(~light), lcols, chunk_rows), lcols, (_LSPLITS, _LSPLIT), (_RSPLITS, _RSPLIT))
    rhot = _dealt(_chunked(rtag.where(~light), [key, *rcols], chunk_rows), [key, *rcols], (_RSPLITS, _RSPLIT), (_LSPLITS, _LSPLIT))
    joined = lhot.select(*lcols, _LSPLIT, _RSPLIT, _COPIES).join(
        rhot.select(key, *rcols, _LSPLIT, _RSPLIT, F.col(_COPIES).alias(_RCOPIES)), [key, _LSPLIT, _RSPLIT]
    )
    expanded = joined.select(*lcols, *rcols, _repeat(F.col(_COPIES) * F.col(_RCOPIES), "__rep")).drop("__rep")
    return plain.union(expanded)
