"""Writers for reports, text outputs and side tables, and typed read-back.

Reports are small aggregates, so they are written as one ``;``-separated
part file with a header, as downstream users expect; the single-partition
step runs only on the final, already aggregated rows. Large outputs (joins,
parsed tables) keep their partitioning. Nothing here replaces or removes what
is already stored: writing to a path that exists fails.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# CSV settings of reports: ``;`` separator, a header line, and values kept
# exactly as they are (Spark trims spaces around values by default).
_REPORT_OPTIONS = {
    "sep": ";",
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def add_version(spark: SparkSession, path: str, write: Callable[[str], None], made_from: str = "", name: str = "") -> str:
    """Has ``write`` fill a new folder under ``path``, then lists it as complete;
    returns the folder. Earlier versions stay as they are, so readers never
    meet a missing or half-written one.

    A job that makes versions again and again can bound their number by reusing
    ``name`` for one that it made itself; ``write`` must then overwrite.
    """
    at = time.time_ns()
    name = f"result-{name or at}"
    folder = f"{path.rstrip('/')}/{name}"
    write(folder)
    done = spark.range(0, 1, 1, 1).select(F.lit(name).alias("name"), F.lit(made_from).alias("made_from"), F.lit(at).alias("at"))
    done.write.mode("overwrite").json(f"{path.rstrip('/')}/complete/{name}")
    return folder


def _listed(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema("name string, made_from string, at long").json(f"{path.rstrip('/')}/complete/*")
    except AnalysisException:
        return None


def newest_version(spark: SparkSession, path: str, made_from: str | None = None) -> str | None:
    """The newest complete folder that :func:`add_version` made under ``path``
    (from ``made_from``, if given); None if there is none."""
    listed = _listed(spark, path)
    if listed is None:
        return None
    if made_from is not None:
        listed = listed.where(F.col("made_from") == made_from)
    name = listed.agg(F.max_by("name", "at")).first()[0]
    return name and f"{path.rstrip('/')}/{name}"


def all_versions(spark: SparkSession, path: str) -> list[str]:
    """All complete folders that :func:`add_version` made under ``path``."""
    listed = _listed(spark, path)
    return [] if listed is None else [f"{path.rstrip('/')}/{row.name}" for row in listed.select("name").collect()]


def write_report(df: DataFrame, path: str, order_by: list[Column] | None = None) -> None:
    """One ``;``-separated CSV part file with a header, in a new folder.

    ``order_by`` orders the rows inside that file.
    """
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    one.write.options(**_REPORT_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a report written by :func:`write_report` with declared types.

    A report holds ``""`` for empty text and nothing for NULL. By default
    Spark reads both as NULL; a null mark that no report holds keeps them apart.
    """
    return spark.read.schema(schema).options(multiLine=True, nullValue="\u0001", **_REPORT_OPTIONS).csv(path)


def store_report(df: DataFrame, path: str, schema: T.StructType, order_by: list[Column] | None = None) -> DataFrame:
    """Stores a report in place of earlier ones under ``path`` and returns it as stored.

    Readers find the last one with :func:`newest_version`; earlier ones stay.
    """
    folder = add_version(df.sparkSession, path, lambda to: write_report(df, to, order_by))
    return read_report(df.sparkSession, folder, schema)


def write_lines(df: DataFrame, path: str, sep: str) -> None:
    """Unquoted, headerless lines: the columns joined by ``sep``.

    NULL fields are written as empty text so that every line has all its
    fields (``concat_ws`` alone would skip them).
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Writes a Parquet table to a new folder."""
    df.write.parquet(path)
