"""The latest known row before a day, for many keys and days at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(asked: DataFrame, known: DataFrame, keys: list[str], asked_day: str, known_day: str) -> DataFrame:
    """Adds to each row of ``asked`` the columns of the row of ``known`` with the
    same ``keys`` and the latest ``known_day`` before ``asked_day``; rows
    without one are left out.

    Days are whole numbers. ``asked`` holds only ``keys`` and ``asked_day``, and
    neither side repeats a key and day. A key then has at most two rows a day,
    so the window that reads them in order stays small whatever lies behind them.
    """
    facts = F.struct(*[c for c in known.columns if c not in keys]).alias("__known")
    days = known.select(*keys, F.col(known_day).alias("__day"), facts, F.lit(False).alias("__asked"))
    asked = asked.select(*keys, F.col(asked_day).alias("__day"), F.lit(None).cast(days.schema["__known"].dataType).alias("__known"), F.lit(True).alias("__asked"))
    before = Window.partitionBy(*keys).orderBy("__day").rangeBetween(Window.unboundedPreceding, -1)
    found = days.union(asked).withColumn("__last", F.last("__known", ignorenulls=True).over(before))
    found = found.where("__asked AND __last IS NOT NULL")
    return found.select(*keys, F.col("__day").alias(asked_day), "__last.*")
