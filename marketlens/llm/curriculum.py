"""Mixing sources to target weights that change over the course of training.

Each source has a weight at the start and at the end, with a straight line
between. The area under the line, against that of all sources, is the
source's share of the mix. Its documents are laid end to end in a random but
repeatable order, over again where the share exceeds the source's size; the
point of training at which the source's schedule has asked for so many words
is the document's position. Sorted by position, the documents give at any
moment the mix that the schedules ask for then.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import WORD, text_or_empty, with_row_key
from marketlens.operators.lineage import cut_lineage


def word_count(column: str) -> Column:
    """Number of words between white space; 0 for null."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("long")


def source_targets(sources: DataFrame, share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """Adds target, the words each source gives to the mix.

    ``sources`` has source_size and weight, one row per source. The mix takes
    ``share`` times all words, split by weight; no source gives more than
    ``most_repeats`` times its size, and what it can't give is split among
    the others by weight.

    With one level of words per unit of weight for all sources that aren't
    full, the sources fill up in the order of size over weight. At each
    source, the level follows from what those before it take when full; the
    highest of these levels is the one that uses up the whole mix.
    """
    full = F.col("source_size") * F.lit(most_repeats)
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("source_size") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    mixed = F.sum("source_size").over(everything) * F.lit(share)
    left = mixed - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sources.withColumn("__level", left / weight)
    level = F.max("__level").over(everything)
    return levels.withColumn("target", F.least(full, F.col("weight") * level)).drop("__level")


def position(demand: Column, start: Column, end: Column) -> Column:
    """The time from 0 to 1 at which a weight that goes from ``start`` to
    ``end`` has asked for the share ``demand`` of all it will ask for."""
    area = demand * (start + end) / 2
    root = F.sqrt(F.greatest(start * start + 2 * (end - start) * area, F.lit(0.0)))
    return F.when(area > 0, F.least(2 * area / (start + root), F.lit(1.0))).otherwise(F.lit(0.0))


def mix_plan(
    docs: DataFrame,
    schedule: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    share: float = 1.5,
    most_repeats: float = 2.0,
    rows_per_block: int = 2_000,
) -> DataFrame:
    """One row per document: ``id_col``, size, source_size, target, taken and
    uses, sorted by the position of its first use.

    ``schedule`` has one row per source: source, start_weight, end_weight
    (null is a source of its own). uses lists each use of the document: its
    position and the words used. The last document that a source gives may
    be used in part, so each source gives its target to the word. Documents
    without words, and those of sources that the schedule doesn't name, are
    never used. Rows that repeat are documents of their own.

    The running count of words within a source is split into blocks of about
    ``rows_per_block`` documents, so a source of any size is shared out evenly.
    """
    # Null sources need a key that joins; a prefix keeps it apart from real names.
    key = F.coalesce(F.concat(F.lit("s"), F.col(source_col).cast("string")), F.lit(""))
    sizes = cut_lineage(
        docs.select(F.col(id_col).alias("id"), key.alias("source"), word_count(text_col).alias("size"))
    )
    weights = schedule.select(
        F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("")).alias("source"),
        F.col("start_weight").cast("double").alias("start"),
        F.col("end_weight").cast("double").alias("end"),
    ).withColumn("weight", (F.col("start") + F.col("end")) / 2)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    sources = source_targets(sources.join(weights.where("weight > 0"), "source"), share, most_repeats)
    sources = cut_lineage(sources.withColumn("blocks", F.ceil(F.col("rows") / rows_per_block)))

    order = F.xxhash64(F.lit("order"), "id")
    rows = sizes.join(sources, "source", "left").withColumn("order", order)
    rows = rows.withColumn("block", F.coalesce(F.pmod("order", "blocks"), F.pmod("order", F.lit(1 << 20))))
    # Without this, the rows stay where the join put them: each source in one task.
    rows = rows.repartition("source", "block")
    in_block = Window.partitionBy("source", "block")
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    running = F.sum("size").over(in_block.orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("before", F.coalesce(running, F.lit(0)))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("source", "block", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("first"))
    rows = rows.join(blocks, ["source", "block"], "left")

    words = F.round("target").cast("long")
    uses = []
    for use in range(math.ceil(most_repeats)):
        begin = F.col("first") + F.col("before") + F.lit(use) * F.col("source_size")
        used = F.least(F.col("size"), words - begin)
        at = position(begin / words, F.col("start"), F.col("end"))
        uses.append(F.when(used > 0, F.struct(at.alias("position"), used.alias("words"))))
    rows = rows.withColumn("uses", F.filter(F.array(*uses), lambda u: u.isNotNull()))
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u["words"])
    plan = rows.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"), "uses")
    # Unused documents have no position; their ids spread them over the sort's ranges.
    return plan.orderBy(F.get("uses", F.lit(0))["position"], id_col)


def ranked_schedule(docs: DataFrame, source_col: str = "source", weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """A schedule that gives the sources, in the order of their names and null
    last, the mean ``weights`` over and over. Every other source fades from
    one and a half times its weight to half of it; the rest grow likewise."""
    names = docs.select(F.col(source_col).alias("source")).distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights))
    first = F.when(rank % 2 == 0, 1.5).otherwise(0.5)
    return names.select("source", (weight * first).alias("start_weight"), (weight * (2 - first)).alias("end_weight"))


def training_order(
    docs: DataFrame, schedule: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """``docs`` in training order: one row per use, with position and the
    number of words used, sorted by position. Texts that share an id are used each."""
    rows = with_row_key(docs, id_col, text_col, source_col)
    plan = mix_plan(rows, schedule, "__row", text_col, source_col).select("__row", F.explode("uses").alias("__use"))
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("position", "words_used")]
    used = rows.dropDuplicates(["__row"]).join(plan, "__row")
    used = used.select(*columns, F.col("__use.position").alias("position"), F.col("__use.words").alias("words_used"))
    return used.orderBy("position", id_col)
