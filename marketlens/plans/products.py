"""Cheapest and dearest products per city name: the third report and its
variant over every city.

Both start from the survey's (city, product) partial aggregate
(:func:`marketlens.plans.prices.city_product_partials`), which already holds
each product's lowest and highest price per city. Per city id a tie-safe
arg-min and arg-max over products follow, then the few per-city rows are
named and merged per city name, and product names are looked up last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import PRICE_TYPE
from marketlens.operators import arg_least
from marketlens.plans.common import Tables
from marketlens.plans.prices import city_product_partials, product_names, typed_prices

PRODUCT_STAT_COLUMNS = [
    "city_name",
    "cheapest_product_name",
    "most_expensive_product_name",
    "price_difference",
]


def name_extremes(
    partials: DataFrame, city_rows: DataFrame, products: DataFrame, keep_empty: bool
) -> DataFrame:
    """Per city name of ``city_rows`` (city_name, city_id): the names of the
    products at the lowest and highest price (ties to the least product id)
    and the price gap, from the survey's (city, product) partials.

    Rows with a NULL price or product id are ignored. A name whose rows all
    drop is kept with NULLs when ``keep_empty``, else left out; a name with
    no survey rows at all is always left out.
    """
    # Repeated (city_name, city_id) rows repeat per-city rows, which the
    # per-name minimum ignores, so they are not deduplicated.
    rows = city_rows.select("city_name", "city_id")
    per_city = partials.groupBy("city_id").agg(
        arg_least(F.col("product_id"), F.col("min_price")).alias("lo"),
        arg_least(F.col("product_id"), -F.col("max_price")).alias("hi"),
    )
    per_name = (
        per_city.join(rows, "city_id")
        .groupBy("city_name")
        .agg(F.min("lo").alias("lo"), F.min("hi").alias("hi"))
    )
    if not keep_empty:
        per_name = per_name.where(F.col("lo").isNotNull())
    names = product_names(products)
    cheap = names.select(
        F.col("product_id").alias("lo_id"), F.col("product_name").alias("cheapest_product_name")
    )
    dear = names.select(
        F.col("product_id").alias("hi_id"), F.col("product_name").alias("most_expensive_product_name")
    )
    return (
        per_name.select(
            "city_name",
            F.col("lo.label").alias("lo_id"),
            F.col("hi.label").alias("hi_id"),
            ((-F.col("hi.k0")) - F.col("lo.k0")).cast(PRICE_TYPE).alias("price_difference"),
        )
        .join(cheap, "lo_id", "left")
        .join(dear, "hi_id", "left")
        .select(*PRODUCT_STAT_COLUMNS)
    )


def product_stat(
    partials: DataFrame, cities: DataFrame, products: DataFrame, extreme: DataFrame
) -> DataFrame:
    """The third report: extremes for the cities picked by extreme_cities.

    ``extreme`` has at most four rows (one per criterion), so the selected
    names are broadcast.
    """
    selected = F.broadcast(extreme.select("city_name").where(F.col("city_name").isNotNull()))
    rows = cities.join(selected, "city_name", "left_semi")
    partials = partials.join(rows.select("city_id"), "city_id", "left_semi")
    return name_extremes(partials, rows, products, keep_empty=True)


def city_price_extremes(partials: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Extremes for every non-NULL survey city name with readable prices."""
    rows = cities.where(F.col("city_name").isNotNull())
    return name_extremes(partials, rows, products, keep_empty=False)


def city_price_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest and dearest product of every survey city name."""
    t = Tables(spark, tables_dir)
    partials = city_product_partials(typed_prices(t["prices"]))
    return city_price_extremes(partials, t["cities"], t["products"])
