"""How long deliveries took, while orders and the dishes ordered both arrive as streams.

A dish is matched to its order when both are there, whichever came first.
Until then it waits in Spark's state, and both are forgotten once no partner
can come any more: when the streams have moved past the longest delivery.
Matches are appended to a Parquet table, each exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.common import work_dir
from marketlens.streaming.running import arriving

#: Rows may come so many days later than others of their table. Spark drops
#: what is exactly as old as it waits for, so it waits a day more.
LATE_DAYS = 7


def _day(moment: str) -> Column:
    """The calendar day as a time in UTC, which streams are ordered by."""
    return F.timestamp_seconds(F.unix_date(F.col(moment).cast("date")).cast("long") * 86_400)


def delivery_times(orders: DataFrame, lineitem: DataFrame, max_days: int = 60) -> DataFrame:
    """One row per ordered dish that was delivered 0 to ``max_days`` days after
    its order; rows that repeat are kept, a missing date matches nothing.

    The tables are streams (or not), each in order of its date with rows up to
    :data:`LATE_DAYS` late."""
    wait = f"{LATE_DAYS + 1} days"
    heads = orders.select(F.col("o_orderkey").alias("order_id"), F.col("o_custkey").alias("customer_id"), _day("o_orderdate").alias("ordered"))
    dishes = lineitem.select(
        F.col("l_orderkey").alias("of_order"), F.col("l_linenumber").alias("line_number"), F.col("l_partkey").alias("dish_id"),
        F.col("l_suppkey").alias("restaurant_id"), _day("l_shipdate").alias("delivered"),
    )
    heads = heads.where("ordered IS NOT NULL").withWatermark("ordered", wait)
    dishes = dishes.where("delivered IS NOT NULL").withWatermark("delivered", wait)
    in_time = F.expr(f"delivered >= ordered AND delivered <= ordered + INTERVAL {24 * int(max_days)} HOURS")
    matched = dishes.join(heads, (F.col("of_order") == F.col("order_id")) & in_time)
    order_day, delivery_day = (F.date_from_unix_date(F.expr(f"CAST(unix_seconds({c}) DIV 86400 AS INT)")) for c in ("ordered", "delivered"))
    return matched.select(
        "order_id", "line_number", "dish_id", "restaurant_id", "customer_id", order_day.alias("order_date"), delivery_day.alias("delivery_date"),
        F.date_diff(delivery_day, order_day).alias("days_taken"),
    )


def delivery_times_stream(
    spark: SparkSession, orders: str, lineitem: str, table_path: str, checkpoint_path: str, max_days: int = 60,
    files_per_batch: int | None = None, fmt: str = "parquet",
) -> DataFrame:
    """Matches what has arrived in the folders ``orders`` and ``lineitem``, going on
    from the last run; returns the table of all matches so far."""
    heads, dishes = (arriving(spark, name, path, files_per_batch, fmt) for name, path in (("orders", orders), ("lineitem", lineitem)))
    writer = delivery_times(heads, dishes, max_days).writeStream.format("parquet").outputMode("append")
    writer.option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start(table_path).awaitTermination()
    return spark.read.parquet(table_path)


def delivery_times_stream_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_days: int = 60, fmt: str = "parquet"
) -> DataFrame:
    """Delivery times of the dishes and orders that have arrived in ``<tables_dir>/lineitem`` and ``orders``."""
    out = (out_dir or work_dir(spark, "delivery_times_stream")).rstrip("/")
    return delivery_times_stream(spark, f"{tables_dir}/orders", f"{tables_dir}/lineitem", f"{out}/table", f"{out}/checkpoint", max_days, fmt=fmt)
