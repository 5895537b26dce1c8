"""Exact copies found by progressive refinement.

Documents are grouped by length and, within a length, by a hash of their
first characters. Only texts whose group still has company are then read in
full and hashed. No text leaves the task that reads it: the groups still
open are passed to the second scan as a bitmap of fixed size, and only
digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import SPACE, text_or_empty
from marketlens.operators.lineage import cut_lineage

#: Bits in one row of Spark's bitmap functions.
_ROW_BITS = 32_768


def normalized(column: str) -> Column:
    """The text with every run of white space turned into one space; null is empty."""
    return F.regexp_replace(text_or_empty(column), SPACE, " ")


def _bit_is_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.get(F.array(*[byte.cast("int").bitwiseAND(1 << k) for k in range(8)]), position % 8) > 0


def copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Mapping[str, Column] | None = None,
    prefix_chars: int = 256,
    bitmap_bits: int = 1 << 25,
) -> DataFrame:
    """One row per document: ``id_col``, keep_id, group_size, kept, then ``carry``.

    Texts are equal when they are identical after :func:`normalized`. Of
    equal texts the row with the smallest id stays (a null id only when no
    other row has one); rows that share that id are all marked as kept. An
    empty table gives an empty result. ``carry`` names further columns
    over ``docs`` to return. The bitmap takes ``bitmap_bits`` / 8 bytes on each
    executor whatever the table's size; two groups that share a bit only
    cause texts to be hashed that need not be.
    """
    carry = carry or {}
    text = normalized(text_col)
    group = F.xxhash64(F.octet_length(text), F.substring(text, 1, prefix_chars))
    open_groups = (
        docs.select(F.octet_length(text).alias("length"), group.alias("group"))
        .groupBy("length", "group")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    bit = F.pmod(F.col("group"), F.lit(bitmap_bits))
    bitmap = (
        open_groups.select(bit.alias("bit"))
        .groupBy((F.col("bit") / _ROW_BITS).cast("int").alias("__row"))
        .agg(F.bitmap_construct_agg(F.col("bit") % _ROW_BITS).alias("__bitmap"))
    )
    rows = docs.select(
        F.col(id_col).alias("__id"), text.alias("__text"), group.alias("__group"),
        *[c.alias(f"__carry{k}") for k, c in enumerate(carry.values())],
    ).withColumn("__bit", F.pmod("__group", F.lit(bitmap_bits)))
    rows = rows.join(F.broadcast(bitmap), (F.col("__bit") / _ROW_BITS).cast("int") == F.col("__row"), "left")
    shared = F.coalesce(_bit_is_set(F.col("__bitmap"), (F.col("__bit") % _ROW_BITS).cast("int")), F.lit(False))
    carried = [f"__carry{k}" for k in range(len(carry))]
    # A text that stands alone gets a key of its own, so that such rows spread evenly.
    # No other has both its length and its group, or it wouldn't stand alone.
    alone = F.concat_ws(":", F.hex("__group"), F.octet_length("__text"))
    hashed = cut_lineage(
        rows.select(
            "__id", *carried, F.when(shared, F.sha2("__text", 256)).otherwise(alone).alias("__digest")
        )
    )
    # Stored, so that the join shuffles both sides anew and Spark can split a large group's rows.
    copies = cut_lineage(
        hashed.groupBy("__digest")
        .agg(F.min("__id").alias("__keep"), F.count(F.lit(1)).alias("__size"))
        .where("__size > 1")
    )
    keep = F.when(F.col("__size").isNull(), F.col("__id")).otherwise(F.col("__keep"))
    return hashed.join(copies, "__digest", "left").select(
        F.col("__id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("__size", F.lit(1).cast("long")).alias("group_size"),
        keep.eqNullSafe(F.col("__id")).alias("kept"),
        *[F.col(c).alias(name) for c, name in zip(carried, carry)],
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns kept.

    The row with the smallest id stays; of rows that repeat both id and text
    one stays.
    """
    digest = F.xxhash64(normalized(text_col))
    groups = copy_groups(docs, id_col, text_col, carry={"digest": digest})
    kept = groups.where("kept").select(F.col(id_col).alias("__kept_id"), F.col("digest").alias("__kept_digest"))
    marked = docs.withColumn("__digest", digest)
    same = F.col(id_col).eqNullSafe(F.col("__kept_id")) & (F.col("__digest") == F.col("__kept_digest"))
    one_each = marked.join(kept, same, "left_semi").dropDuplicates([id_col, "__digest"])
    return one_each.select(*[F.col(f"`{c}`") for c in docs.columns])
