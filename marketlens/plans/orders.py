"""Orders of a food-delivery service as a dimensional model.

Suppliers are its restaurants, parts its dishes, and line items the dishes
ordered. A load writes three dimensions, each with an unknown member, a date
dimension and the facts into a new version of the model, so readers always
find a whole one and loading the same data again gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.common import Tables, work_dir
from marketlens.sources.sinks import add_version

#: Key of the dimension row that stands for a missing or unknown one.
UNKNOWN = -1

# Source table and key column of each dimension.
DIMENSIONS = {"customer": ("customer", "c_custkey"), "restaurant": ("supplier", "s_suppkey"), "dish": ("part", "p_partkey")}


def dimension(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` keyed by ``<name>_id``, and the unknown member, whose attributes are NULL."""
    attributes = [F.col(c).alias(c.split("_", 1)[1]) for c in rows.columns if c != key]
    known = rows.select(F.col(key).alias(f"{name}_id"), *attributes)
    unknown = rows.sparkSession.range(1).select(F.lit(UNKNOWN).cast("long").alias(f"{name}_id"))
    return known.unionByName(unknown, allowMissingColumns=True)


def date_dimension(orders: DataFrame) -> DataFrame:
    """One row per calendar date with an order."""
    dates = orders.select(F.col("o_orderdate").cast("date").alias("order_date")).where("order_date is not null").distinct()
    parts: dict[str, Column] = {
        "year": F.year("order_date"), "quarter": F.quarter("order_date"), "month": F.month("order_date"),
        "day": F.day("order_date"), "weekday": F.weekday("order_date"),
    }
    return dates.select("order_date", *[value.alias(name) for name, value in parts.items()])


def order_lines(lineitem: DataFrame, orders: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """One fact per line item; ids without a dimension row become the unknown member."""
    heads = orders.select(F.col("o_orderkey").alias("l_orderkey"), F.col("o_orderdate").cast("date").alias("order_date"), "o_custkey")
    facts = lineitem.join(heads, "l_orderkey", "left")
    for name, key in (("customer", "o_custkey"), ("restaurant", "l_suppkey"), ("dish", "l_partkey")):
        known = dimensions[name].select(f"{name}_id")
        facts = facts.join(known, facts[key] == known[f"{name}_id"], "left")
    ids = [F.coalesce(f"{name}_id", F.lit(UNKNOWN).cast("long")).alias(f"{name}_id") for name in DIMENSIONS]
    return facts.select(
        F.col("l_orderkey").alias("order_id"), F.col("l_linenumber").alias("line_number"), "order_date", *ids,
        F.col("l_quantity").alias("quantity"), F.col("l_extendedprice").alias("amount"),
    )


def check_dimensions(facts: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Raises if a fact lacks one of its dimension rows (a NULL date has none)."""
    for name, rows in dimensions.items():
        key = "order_date" if name == "date" else f"{name}_id"
        used = facts.select(key).where(F.col(key).isNotNull()).distinct()
        if not used.join(rows, key, "left_anti").isEmpty():
            raise ValueError(f"facts without a row in the {name} dimension")


def food_delivery_star_schema_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the orders into facts and dimensions; returns the order-line facts as stored."""
    t = Tables(spark, tables_dir)

    def write(folder: str) -> None:
        stored = {}
        for name, (source, key) in DIMENSIONS.items():
            dimension(t[source], key, name).write.parquet(f"{folder}/{name}")
            stored[name] = spark.read.parquet(f"{folder}/{name}")
        date_dimension(t["orders"]).write.parquet(f"{folder}/date")
        order_lines(t["lineitem"], t["orders"], stored).write.parquet(f"{folder}/order_line")
        check_dimensions(spark.read.parquet(f"{folder}/order_line"), stored | {"date": spark.read.parquet(f"{folder}/date")})

    model = add_version(spark, out_dir or work_dir(spark, "food_delivery_star_schema"), write)
    return spark.read.parquet(f"{model}/order_line")
