"""What the customers of a food-delivery service order, and whether they return."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import cut_lineage, skew_safe_join
from marketlens.plans.common import Tables

#: About so many ordered dishes, and pairs of them, are given to one task.
ROWS_PER_TASK = 500_000
PAIRS_PER_TASK = 1_000_000


def _order_sizes(held: DataFrame, tasks: int) -> Row:
    """Of the orders in ``held``: their number, the dishes of the largest, and the
    pairs that all but very large ones make."""
    sizes = held.select("order_id").repartition(tasks, "order_id").groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))
    pairs = F.when(F.col("size") <= math.isqrt(PAIRS_PER_TASK), F.col("size") * F.col("size"))
    return sizes.agg(F.count(F.lit(1)).alias("orders"), F.max("size").alias("largest"), F.sum(pairs).alias("pairs")).first()


def dishes_ordered_together(lineitem: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of dishes that at least ``min_orders`` orders hold together, and how
    much more often that is than by chance (lift).

    A pair can't be more frequent than either of its dishes, so rarer dishes are
    left out before pairs are made, unless they make fewer pairs than there are rows
    to search for them. An order with very many dishes is split over tasks by the
    join. More orders make more partitions, not larger ones; only those in which
    dishes and pairs are counted are sized by Spark.
    """
    held = lineitem.select(F.col("l_orderkey").alias("order_id"), F.col("l_partkey").alias("dish")).where("dish IS NOT NULL")
    tasks = math.ceil(held.count() / ROWS_PER_TASK) or 1
    held = cut_lineage(held.repartition(tasks, "order_id", "dish").distinct())
    sizes = _order_sizes(held, tasks)
    orders = float(sizes.orders)
    dishes = cut_lineage(held.groupBy("dish").agg(F.count(F.lit(1)).alias("orders")))
    rows = dishes.agg(F.sum("orders").alias("every"), F.sum(F.when(F.col("orders") < min_orders, F.col("orders"))).alias("rare")).first()
    dishes = dishes.where(F.col("orders") >= min_orders)
    # In its order, a dish makes fewer pairs than the largest order has dishes.
    if (rows.rare or 0) * (sizes.largest or 0) > (rows.every or 0):
        # A hash join keeps only its smaller side in memory, a sort would keep both.
        held = cut_lineage(held.join(dishes.select("dish").hint("shuffle_hash"), "dish", "left_semi"))
        sizes = _order_sizes(held, tasks)
    pairs = skew_safe_join(
        held.select("order_id", F.col("dish").alias("dish_a")),
        held.select("order_id", F.col("dish").alias("dish_b")),
        "order_id",
        pairs_per_task=PAIRS_PER_TASK,
        partitions=math.ceil((sizes.pairs or 1) / PAIRS_PER_TASK),
        most_pairs=(sizes.largest or 0) ** 2,
    )
    pairs = pairs.where("dish_a < dish_b").groupBy("dish_a", "dish_b").agg(F.count(F.lit(1)).alias("order_cnt")).where(F.col("order_cnt") >= min_orders)
    for side in ("a", "b"):
        pairs = pairs.join(dishes.select(F.col("dish").alias(f"dish_{side}"), F.col("orders").alias(f"orders_{side}")), f"dish_{side}")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("dish_a", "dish_b", "order_cnt", (F.col("order_cnt") * F.lit(orders) / by_chance).alias("lift"))


def dishes_ordered_together_job(spark: SparkSession, tables_dir: str, min_orders: int = 2) -> DataFrame:
    """Pairs of dishes ordered together, to recommend one beside the other."""
    return dishes_ordered_together(Tables(spark, tables_dir)["lineitem"], min_orders)


def customer_retention(orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered again in
    each later month, up to the last month with an order.

    Orders are reduced to one row per customer and month before anything is
    ordered by time.
    """
    months = orders.select("o_custkey", F.trunc("o_orderdate", "month").alias("month")).dropna().distinct()
    first = F.min("month").over(Window.partitionBy("o_custkey")).alias("first_month")
    later = F.months_between("month", "first_month").cast("int").alias("months_later")
    active = months.select("month", first).groupBy("first_month", later).agg(F.count(F.lit(1)).alias("active_cnt"))
    # From here on there are at most as many rows as pairs of months.
    last = F.max(F.add_months("first_month", F.col("months_later"))).over(Window.partitionBy())
    begun = active.select("*", last.alias("last")).where("months_later = 0").withColumnRenamed("active_cnt", "customer_cnt")
    span = F.sequence(F.lit(0), F.months_between("last", "first_month").cast("int"))
    every = begun.select("first_month", "customer_cnt", F.explode(span).alias("months_later"))
    found = every.join(active, ["first_month", "months_later"], "left").na.fill(0, ["active_cnt"])
    return found.select("first_month", "months_later", "customer_cnt", "active_cnt", (F.col("active_cnt") / F.col("customer_cnt")).alias("retention"))


def customer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each month order again in later months."""
    return customer_retention(Tables(spark, tables_dir)["orders"])
