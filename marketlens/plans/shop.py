"""Shop export jobs: validating the product and price exports and joining
descriptions to prices.

Both exports are text with dirty ids. An id is valid when, trimmed, it is
ASCII digits; its value is that integer, so ``007`` meets ``7``. The join
pairs every description with every price of its id (m x n rows per id) and
uses :func:`skew_safe_join`, because one id can carry far more rows than
the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import PRICE_TYPE, decimal_comma, half_up_mean, price_value, shop_id
from marketlens.operators import skew_safe_join
from marketlens.plans.common import Tables, work_dir
from marketlens.sources.sinks import write_lines, write_table

BAD_ID = "bad id"


def _validated(raw: DataFrame, value_col: str, missing_reason: str) -> DataFrame:
    pid = shop_id(F.col("product_id"))
    reason = F.when(pid.isNull(), F.lit(BAD_ID)).when(F.col(value_col).isNull(), F.lit(missing_reason))
    return raw.select("*", pid.alias("__id"), reason.alias("__reason"))


def shop_products(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) product rows. Accepted: product_id BIGINT and the
    description unchanged. Rejected: the raw row and its reason."""
    v = _validated(raw, "description", "missing description")
    ok = v.where(F.col("__reason").isNull()).select(F.col("__id").alias("product_id"), "description")
    bad = v.where(F.col("__reason").isNotNull()).select(*raw.columns, F.col("__reason").alias("reason"))
    return ok, bad


def shop_prices(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) price rows. Accepted: product_id BIGINT, the price
    text with commas as dots, and its value as DECIMAL(18,2) (NULL when
    unreadable). Rejected: the raw row and its reason."""
    v = _validated(raw, "price", "missing price")
    ok = v.where(F.col("__reason").isNull()).select(
        F.col("__id").alias("product_id"),
        decimal_comma(F.col("price")).alias("price"),
        price_value(F.col("price")).alias("price_value"),
    )
    bad = v.where(F.col("__reason").isNotNull()).select(*raw.columns, F.col("__reason").alias("reason"))
    return ok, bad


def product_price_join(products: DataFrame, prices: DataFrame, how: str = "inner") -> DataFrame:
    """Every accepted description with every accepted price of its id.

    ``how='left'`` also keeps descriptions that have no price, with a NULL
    price.
    """
    return skew_safe_join(products, prices.select("product_id", "price"), "product_id", how)


def shop_join_fanout(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Per id found on either side: rows on each side and the pairs the
    join makes for it. Both sides are aggregated before they meet."""
    pc = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_rows"))
    qc = prices.groupBy("product_id").agg(F.count(F.lit(1)).alias("price_rows"))
    zero = F.lit(0).cast("long")
    return (
        pc.join(qc, "product_id", "full")
        .select(
            "product_id",
            F.coalesce("product_rows", zero).alias("product_rows"),
            F.coalesce("price_rows", zero).alias("price_rows"),
        )
        .withColumn("pairs", F.col("product_rows") * F.col("price_rows"))
    )


def shop_tagged_union(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Both exports stacked as (product_id, value, table_name)."""
    return products.select(
        "product_id", F.col("description").alias("value"), F.lit("product").alias("table_name")
    ).unionByName(
        prices.select("product_id", F.col("price").alias("value"), F.lit("price").alias("table_name"))
    )


def shop_price_stats(raw_prices: DataFrame) -> DataFrame:
    """Per valid id: readable prices, min, max and mean (half up, 2 places).

    Rows without a price still make their id appear, with no readable price.
    """
    rows = raw_prices.select(
        shop_id(F.col("product_id")).alias("product_id"), price_value(F.col("price")).alias("v")
    ).where(F.col("product_id").isNotNull())
    g = rows.groupBy("product_id").agg(
        F.count("v").alias("price_cnt"),
        F.min("v").alias("min_price"),
        F.max("v").alias("max_price"),
        F.sum("v").alias("s"),
    )
    return g.select(
        "product_id",
        "price_cnt",
        "min_price",
        "max_price",
        half_up_mean(F.col("s"), F.col("price_cnt"), 2, 2).cast(PRICE_TYPE).alias("price_avg"),
    )


# Job entry points: read the tables from ``tables_dir``.


def _accepted(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    return shop_products(t["shop_product"])[0], shop_prices(t["shop_price"])[0]


def product_price_join_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The shop join. The joined rows are computed once and stored as a
    Parquet table (``out_dir/rows``); the job's text output, unquoted
    tab-separated lines of id, description and price (``out_dir/lines``),
    is written from that table, which is also what is returned."""
    out = (out_dir or work_dir(spark, "product_price_join")).rstrip("/")
    products, prices = _accepted(spark, tables_dir)
    write_table(product_price_join(products, prices), f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    write_lines(rows, f"{out}/lines", "\t")
    return rows


def product_price_left_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every description with each of its prices, or one NULL price."""
    products, prices = _accepted(spark, tables_dir)
    return product_price_join(products, prices, how="left")


def shop_join_fanout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per id on each side of the shop join."""
    return shop_join_fanout(*_accepted(spark, tables_dir))


def shop_tagged_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both shop exports as one tagged record set."""
    return shop_tagged_union(*_accepted(spark, tables_dir))


def shop_price_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price statistics per shop id."""
    return shop_price_stats(Tables(spark, tables_dir)["shop_price"])


def shop_product_parse_job(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Accepted product rows; rejected rows go to a quarantine table."""
    ok, bad = shop_products(Tables(spark, tables_dir)["shop_product"])
    write_table(bad, quarantine_dir or work_dir(spark, "shop_product_quarantine"))
    return ok


def shop_price_parse_job(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Accepted price rows; rejected rows go to a quarantine table."""
    ok, bad = shop_prices(Tables(spark, tables_dir)["shop_price"])
    write_table(bad, quarantine_dir or work_dir(spark, "shop_price_quarantine"))
    return ok
