"""Aggregation helpers: tie-safe arg-extremes and ranked top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def arg_least(label: Column, *keys: Column) -> Column:
    """Aggregate: the struct (keys..., label) that is least in that order.

    Rows where any key or the label is NULL are ignored, so a NULL can never
    win; ties on the keys go to the least label. Negate a numeric key to get
    the greatest value instead. The result is NULL when no row qualifies.
    ``min`` over a struct is an ordinary declarative aggregate, so Spark
    computes it partially on each map task before the shuffle.
    """
    valid = label.isNotNull()
    for k in keys:
        valid = valid & k.isNotNull()
    fields = [k.alias(f"k{i}") for i, k in enumerate(keys)] + [label.alias("label")]
    return F.min(F.when(valid, F.struct(*fields)))


def unpivot_pairs(row: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Turns the columns of ``row`` into (name, value) rows with ``stack``."""
    args: list[Column] = [F.lit(len(row.columns))]
    for c in row.columns:
        args += [F.lit(c), F.col(c)]
    return row.select(F.stack(*args)).toDF(name_col, value_col)


def ranked_top(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a top-k (each task keeps only its best
    ``k`` rows), so the numbering window only ever sees ``k`` rows.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    top = df.orderBy(*order).limit(k)
    numbered = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *df.columns)
