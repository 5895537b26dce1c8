"""Monthly mean prices that are published once, when their month is complete.

Prices are observed up to months before their export arrives. A month stays
open for some days after its end; then its means are written and never change.
Until then Spark's state holds counts and sums per product and month, and drops
them with the month. Rows that come later are set aside in a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlens.functions import PRICE_TYPE, half_up_mean, price_value
from marketlens.plans.common import work_dir
from marketlens.sources.sinks import add_version, all_versions, newest_version
from marketlens.streaming.running import arriving

_LONG_AGO = -100_000

#: An open month is counted in so many parts, each with some rows of every
#: product, so that neither a month nor a product is the work of one task.
PARTS = 32


def dated_prices(history: DataFrame, grace_days: int) -> DataFrame:
    """Adds to rows with an export date: cents (the price), month, and closes, the
    time at which the month closes. Rows that can't count closed long ago."""
    month_end = F.last_day(F.date_from_unix_date("obs_date"))
    cents = (price_value(F.col("price")) * 100).cast("long")
    closes = F.when(cents.isNotNull() & F.col("product_id").isNotNull(), (F.unix_date(month_end) + grace_days).cast("long"))
    return history.where("export_date IS NOT NULL").select(
        "*", cents.alias("cents"), F.trunc(month_end, "month").alias("month"), _time(F.coalesce(closes, F.lit(_LONG_AGO))).alias("closes"),
        _time(F.col("export_date").cast("long")).alias("exported"),
    )


def _time(day: Column) -> Column:
    return F.timestamp_seconds(day * 86_400)


def _count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds rows to a part of an open month, or gives its totals out when the month closes."""
    products, prices, cents = state.get if state.exists else ([], [], [])
    totals = pd.DataFrame({"product_id": products, "prices": prices, "cents": cents}, dtype="int64")
    if state.hasTimedOut:
        state.remove()
        yield totals.assign(month=key[0])[["product_id", "month", "prices", "cents"]]
        return
    for rows in batches:
        totals = pd.concat([totals, rows[["product_id", "prices", "cents"]]]).groupby("product_id", as_index=False).sum()
    state.update(tuple(totals[c].tolist() for c in ("product_id", "prices", "cents")))
    state.setTimeoutTimestamp(int(key[1]) - 1)


def month_parts(history: DataFrame, grace_days: int = 60) -> DataFrame:
    """A stream of product_id, month, prices and cents: the parts of each month
    that has closed, all in the same micro-batch.

    Exports come in order of their date. Copies of a row have its export date, so
    an obs_id is remembered only until the next exports are through.
    """
    # All rows move time on, also those that don't count. A day's wait lets an
    # export come in several deliveries.
    rows = dated_prices(history, grace_days).withWatermark("exported", "1 day").where("exported <= closes")
    rows = rows.dropDuplicatesWithinWatermark(["obs_id"]).withColumn("part", F.pmod(F.xxhash64("obs_id"), F.lit(PARTS)))
    rows = rows.select("product_id", "month", F.unix_millis("closes").alias("closes"), "part", F.lit(1).cast("long").alias("prices"), "cents", "exported")
    return rows.groupBy("month", "closes", "part").applyInPandasWithState(
        _count, "product_id int, month date, prices long, cents long", "products array<int>, prices array<long>, cents array<long>", "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def publish(parts: DataFrame, table_path: str, batch_id: int) -> None:
    """Adds the months that a micro-batch closes to the table, unless an earlier try did."""
    spark, batch = parts.sparkSession, f"batch {batch_id}"
    months = parts.groupBy("product_id", "month").agg(F.sum("prices").alias("price_cnt"), F.sum("cents").alias("cents"))
    average = half_up_mean(F.col("cents") / F.lit(100).cast("decimal(3,0)"), F.col("price_cnt"), 2, 2)
    months = months.select("product_id", "month", "price_cnt", average.cast(PRICE_TYPE).alias("price_avg")).persist()
    try:
        if not months.isEmpty() and newest_version(spark, table_path, batch) is None:
            add_version(spark, table_path, months.write.parquet, batch)
    finally:
        months.unpersist()


def published(spark: SparkSession, table_path: str) -> DataFrame:
    """All months published so far: product_id, month, price_cnt and price_avg."""
    schema = f"product_id int, month date, price_cnt long, price_avg {PRICE_TYPE}"
    folders = all_versions(spark, table_path)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def closed_month_prices_stream(
    spark: SparkSession, source: str, table_path: str, late_path: str, checkpoint_path: str, grace_days: int = 60,
    files_per_batch: int | None = None, fmt: str = "parquet",
) -> DataFrame:
    """Reads the exports that have arrived in ``source``, going on from the last run,
    and publishes each product's mean price of every month that has closed.

    A month closes ``grace_days`` days after its end. Rows exported later are
    appended to the table at ``late_path``. Returns all months published so far.
    """
    history = arriving(spark, "price_history", source, files_per_batch, fmt)
    counted = month_parts(history, grace_days).writeStream.foreachBatch(lambda parts, number: publish(parts, table_path, number))
    counted.option("checkpointLocation", f"{checkpoint_path}/months").trigger(availableNow=True).start().awaitTermination()
    late = dated_prices(history, grace_days).where(F.col("cents").isNotNull() & F.col("month").isNotNull() & F.col("product_id").isNotNull())
    late = late.where("exported > closes").select(*history.columns).writeStream.format("parquet")
    late.option("checkpointLocation", f"{checkpoint_path}/late").trigger(availableNow=True).start(late_path).awaitTermination()
    return published(spark, table_path)


def closed_month_prices_stream_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, grace_days: int = 60, fmt: str = "parquet"
) -> DataFrame:
    """Monthly mean prices, each published once, from the exports in ``<tables_dir>/price_history``."""
    out = (out_dir or work_dir(spark, "closed_month_prices_stream")).rstrip("/")
    places = (f"{out}/table", f"{out}/late", f"{out}/checkpoint")
    return closed_month_prices_stream(spark, f"{tables_dir}/price_history", *places, grace_days, fmt=fmt)
