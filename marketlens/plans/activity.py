"""Active users of any period, from one stored summary per day.

A summary is a sketch from which the number of distinct users is estimated.
Sketches of several days can be merged without counting a user twice, so any
period is answered from the summaries alone. With 2^14 counters each, the
estimates' standard error is under 1 %, and a summary takes at most 16 KB.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.common import Tables, work_dir

#: Binary logarithm of a sketch's number of counters.
COUNTERS = 14


def daily_summaries(events: DataFrame) -> DataFrame:
    """day, users (a sketch) and checksum (of the users of all its events)."""
    rows = events.select(F.col("ts").cast("date").alias("day"), "user_id").dropna()
    # Below 2^31 each, so their sum can't overflow.
    check = F.sum(F.pmod(F.xxhash64("user_id"), F.lit(1 << 31)))
    return rows.groupBy("day").agg(F.hll_sketch_agg("user_id", COUNTERS).alias("users"), check.alias("checksum"))


def add_days(events: DataFrame, path: str) -> None:
    """Stores a summary of each day in ``events``; summaries already stored stay as they are.

    The same events given again store nothing. Events that come late for a
    stored day get a summary of their own, which is merged when read.
    """
    found = daily_summaries(events)
    try:
        held = found.sparkSession.read.schema(found.schema).parquet(path).select("day", "checksum")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        found = found.join(held, ["day", "checksum"], "left_anti")
    found.write.mode("append").parquet(path)


def _estimate(sketches: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches)), F.lit(0).cast("long"))


def users_between(spark: SparkSession, path: str, first_day: str, last_day: str) -> int:
    """The estimated number of users active from ``first_day`` to ``last_day``, both included."""
    days = spark.read.parquet(path).where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return days.agg(_estimate(F.col("users"))).first()[0]


def active_users(summaries: DataFrame) -> DataFrame:
    """Users active in the 1, 7 and 30 days that end with each calendar day,
    from the first day with a summary to the last.

    Each day's summary is given to the days whose periods hold it, and merged there.
    """
    ahead = summaries.select(F.explode(F.sequence(F.lit(0), F.lit(29))).alias("ago"), "day", "users")
    periods = ahead.select(F.date_add("day", F.col("ago")).alias("day"), "ago", "users")
    found = periods.groupBy("day").agg(
        *[_estimate(F.when(F.col("ago") < days, F.col("users"))).alias(name) for name, days in (("day_users", 1), ("week_users", 7), ("month_users", 30))]
    )
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    every = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    zero = {name: 0 for name in found.columns[1:]}
    return every.join(found, "day", "left").na.fill(zero)


def active_users_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Users active in the day, week and 30 days up to each day."""
    path = f"{(out_dir or work_dir(spark, 'active_users')).rstrip('/')}/days"
    add_days(Tables(spark, tables_dir)["events"], path)
    return active_users(spark.read.parquet(path))
