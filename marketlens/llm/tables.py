"""Reading the text tables, and frames whose helper columns clash with nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What counts as white space between words: space, tab, line ends, form feed.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def with_row_key(docs: DataFrame, id_col: str, *columns: str) -> DataFrame:
    """Adds __row, equal only for rows that are equal in id and ``columns``, so
    that other rows with the same id are told apart. It is never null."""
    return docs.withColumn("__row", F.struct(F.col(id_col).alias("id"), F.xxhash64(*columns).alias("rest")))


def without_rows(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``docs`` whose id is not among ``ids`` (null matches null)."""
    dropped = ids.select(F.col(id_col).alias("__dropped")).distinct()
    return docs.join(dropped, F.col(id_col).eqNullSafe(F.col("__dropped")), "left_anti")
