"""Price survey jobs: typing the survey, product statistics, city means and
the cities priced above average.

Prices arrive as text with a decimal comma. They are typed once
(:func:`typed_prices`) into DECIMAL(18,2), so sums, means and comparisons
are exact. Everything that needs per-city figures starts from one
aggregate at (city, product) grain (:func:`city_product_partials`): the
fact table is shuffled once, as partial aggregates, and the result has at
most cities x products rows whatever the size of the survey.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import PRICE_TYPE, half_up_mean, price_value
from marketlens.plans.common import Tables, cut_lineage, work_dir
from marketlens.sources.sinks import write_table

PRICE_STAT_COLUMNS = ["product_id", "min_price", "max_price", "price_avg"]


def typed_prices(prices: DataFrame) -> DataFrame:
    """Survey rows with the price read as DECIMAL(18,2); unreadable text
    gives a NULL price, and no row is dropped."""
    return prices.select("city_id", "product_id", price_value(F.col("price")).alias("price"))


def watchlist_ids(watchlist: DataFrame) -> DataFrame:
    """Product ids of the watchlist, repeats kept (for semi joins, where
    repeats change nothing)."""
    return watchlist.select("product_id").where(F.col("product_id").isNotNull())


def restrict_to_watchlist(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Survey rows of watchlist products only (a semi join: repeated
    watchlist ids do not repeat rows)."""
    return prices.join(watchlist_ids(watchlist), "product_id", "left_semi")


def city_product_partials(prices: DataFrame) -> DataFrame:
    """Per (city_id, product_id), NULL keys included: row_cnt, price_cnt
    (non-NULL prices), price_sum, min_price, max_price."""
    return prices.groupBy("city_id", "product_id").agg(
        F.count(F.lit(1)).alias("row_cnt"),
        F.count("price").alias("price_cnt"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def _product_stat_columns(min_c, max_c, sum_c, cnt_c) -> list:
    return [
        F.col("product_id"),
        min_c.cast(PRICE_TYPE).alias("min_price"),
        max_c.cast(PRICE_TYPE).alias("max_price"),
        half_up_mean(sum_c, cnt_c, 2, 2).cast(PRICE_TYPE).alias("price_avg"),
    ]


def product_stats(prices: DataFrame) -> DataFrame:
    """Per product_id (NULL included): min, max and mean price over rows,
    the mean exact and rounded half up to 2 places. A product whose prices
    are all NULL gets NULL statistics."""
    g = prices.groupBy("product_id").agg(
        F.min("price").alias("mn"),
        F.max("price").alias("mx"),
        F.sum("price").alias("s"),
        F.count("price").alias("n"),
    )
    return g.select(*_product_stat_columns(F.col("mn"), F.col("mx"), F.col("s"), F.col("n")))


def product_stats_from_partials(partials: DataFrame) -> DataFrame:
    """:func:`product_stats` rolled up from :func:`city_product_partials`."""
    g = partials.groupBy("product_id").agg(
        F.min("min_price").alias("mn"),
        F.max("max_price").alias("mx"),
        F.sum("price_sum").alias("s"),
        F.sum("price_cnt").alias("n"),
    )
    return g.select(*_product_stat_columns(F.col("mn"), F.col("mx"), F.col("s"), F.col("n")))


def price_stat(prices: DataFrame, watchlist: DataFrame, restrict: bool = True) -> DataFrame:
    """The first report: price statistics per product.

    With ``restrict`` (the report as specified) only watchlist products are
    reported; without it every product of the survey is, the watchlist
    filtering nothing.
    """
    rows = restrict_to_watchlist(prices, watchlist) if restrict else prices
    return product_stats(rows)


def city_means(partials: DataFrame) -> DataFrame:
    """City means from partials: rows with both keys and at least one price."""
    return partials.where(
        F.col("city_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("price_cnt") > 0)
    )


def above_average_city_products(partials: DataFrame, stats: DataFrame) -> DataFrame:
    """(city_id, product_id) pairs whose exact city mean is strictly above
    the product's rounded mean ``stats.price_avg``.

    The comparison ``sum / n > avg`` is made as ``sum > avg * n`` in
    decimals, so it is exact. Products absent from ``stats`` (outside the
    watchlist, for the restricted report) take no part.
    """
    means = city_means(partials)
    avg = stats.select("product_id", "price_avg").where(F.col("price_avg").isNotNull())
    joined = means.join(avg, "product_id")
    return joined.where(F.col("price_sum") > F.col("price_avg") * F.col("price_cnt")).select(
        "city_id",
        "product_id",
        (F.col("price_sum").cast("double") / F.col("price_cnt")).alias("city_avg"),
        "price_avg",
    )


def above_average_cities(partials: DataFrame, stats: DataFrame) -> DataFrame:
    """Distinct cities above average on at least one product of ``stats``."""
    return above_average_city_products(partials, stats).select("city_id").distinct()


def above_average_pairs(partials: DataFrame) -> DataFrame:
    """:func:`above_average_city_products` for every product of
    ``partials``, with each product's rounded mean taken from a window over
    that product's partial rows (rows with a NULL city included), so the
    survey behind the partials is read once."""
    per_product = Window.partitionBy("product_id")
    price_avg = half_up_mean(
        F.sum("price_sum").over(per_product), F.sum("price_cnt").over(per_product), 2, 2
    ).cast(PRICE_TYPE)
    rows = partials.where(F.col("product_id").isNotNull()).select("*", price_avg.alias("price_avg"))
    return city_means(rows).where(
        F.col("price_avg").isNotNull() & (F.col("price_sum") > F.col("price_avg") * F.col("price_cnt"))
    ).select(
        "city_id",
        "product_id",
        (F.col("price_sum").cast("double") / F.col("price_cnt")).alias("city_avg"),
        "price_avg",
    )


def city_product_means(prices: DataFrame) -> DataFrame:
    """Per (city_id, product_id) with both ids: price_cnt and the exact,
    unrounded mean (NULL when no price is readable)."""
    p = city_product_partials(prices).where(
        F.col("city_id").isNotNull() & F.col("product_id").isNotNull()
    )
    return p.select(
        "city_id",
        "product_id",
        "price_cnt",
        F.when(F.col("price_cnt") > 0, F.col("price_sum").cast("double") / F.col("price_cnt")).alias(
            "price_avg"
        ),
    )


def above_global_average_cities(prices: DataFrame) -> DataFrame:
    """Cities whose mean over all their prices is strictly above the mean
    of every price in the survey, with their unrounded mean.

    The global sum and count come from the per-city aggregate through one
    scalar subquery, and ``s/n > S/N`` is tested as ``s*N > S*n`` exactly.
    """
    # One row per city: materialized once, so the survey is read once for
    # both the per-city and the overall figures.
    per_city = cut_lineage(
        prices.groupBy("city_id").agg(F.sum("price").alias("s"), F.count("price").alias("n"))
    )
    overall = per_city.select(F.struct(F.sum("s").alias("S"), F.sum("n").alias("N"))).scalar()
    return per_city.where(
        F.col("city_id").isNotNull()
        & (F.col("n") > 0)
        & (F.col("s") * overall["N"] > overall["S"] * F.col("n"))
    ).select("city_id", (F.col("s").cast("double") / F.col("n")).alias("price_avg"))


def price_median_approx(prices: DataFrame) -> DataFrame:
    """Median price per product: the lowest observed price that at least half
    of the product's prices don't exceed.

    Rows are first counted per (product, price), so only distinct prices are
    shuffled and sorted, however many observations a product has.
    """
    valid = prices.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
    counts = valid.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n"))
    product = Window.partitionBy("product_id")
    upto = F.sum("n").over(product.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    half = counts.select("product_id", "price", (2 * upto >= F.sum("n").over(product)).alias("half"))
    return half.where("half").groupBy("product_id").agg(F.min("price").cast(PRICE_TYPE).alias("median_price"))


def price_text_quality(prices: DataFrame) -> DataFrame:
    """Per city_id (NULL included): rows, missing price text, unreadable
    price text and readable prices written with a decimal comma."""
    value = price_value(F.col("price"))
    return prices.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("row_cnt"),
        F.count_if(F.col("price").isNull()).alias("missing_cnt"),
        F.count_if(F.col("price").isNotNull() & value.isNull()).alias("unreadable_cnt"),
        F.count_if(value.isNotNull() & F.col("price").contains(",")).alias("comma_cnt"),
    )


def unreadable_prices(prices: DataFrame) -> DataFrame:
    """Raw survey rows whose price text is present but unreadable."""
    return prices.where(F.col("price").isNotNull() & price_value(F.col("price")).isNull())


def product_names(products: DataFrame) -> DataFrame:
    """One name per product id: the least non-NULL name (names as stored)."""
    return products.groupBy("product_id").agg(F.min("product_name").alias("product_name"))


def watchlist_coverage(watchlist: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """Per distinct watchlist product: its name, the number of cities with a
    readable price for it and its rows with a readable price."""
    ids = watchlist_ids(watchlist).distinct()
    cover = (
        restrict_to_watchlist(prices.where(F.col("price").isNotNull()), watchlist)
        .groupBy("product_id")
        .agg(F.count_distinct("city_id").alias("city_cnt"), F.count(F.lit(1)).alias("price_rows"))
    )
    names = product_names(products.join(ids, "product_id", "left_semi"))
    return (
        ids.join(names, "product_id", "left")
        .join(cover, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            F.coalesce("city_cnt", F.lit(0).cast("long")).alias("city_cnt"),
            F.coalesce("price_rows", F.lit(0).cast("long")).alias("price_rows"),
        )
    )


# Job entry points: read the tables from ``tables_dir``.


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_prices(Tables(spark, tables_dir)["prices"])


def price_stat_rows(spark: SparkSession, tables_dir: str, restrict: bool = True) -> DataFrame:
    """The first report's rows, not stored."""
    t = Tables(spark, tables_dir)
    return price_stat(typed_prices(t["prices"]), t["watchlist"], restrict)


def _watchlist_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return city_product_partials(restrict_to_watchlist(typed_prices(t["prices"]), t["watchlist"]))


def above_average_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities above average on a watchlist product."""
    return above_average_pairs(_watchlist_partials(spark, tables_dir)).select("city_id").distinct()


def above_average_cities_unrestricted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities above average on any product."""
    partials = city_product_partials(_prices(spark, tables_dir))
    return above_average_pairs(partials).select("city_id").distinct()


def above_average_city_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and watchlist product pairs that make a city eligible."""
    return above_average_pairs(_watchlist_partials(spark, tables_dir))


def eligible_city_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct cities above average on a watchlist product."""
    return above_average_cities_job(spark, tables_dir).agg(F.count(F.lit(1)).alias("city_cnt"))


def city_product_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price of each product in each city."""
    return city_product_means(_prices(spark, tables_dir))


def above_global_average_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities dearer on average than the whole survey."""
    return above_global_average_cities(_prices(spark, tables_dir))


def price_median_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median price per product."""
    return price_median_approx(_prices(spark, tables_dir))


def price_text_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unreadable price text per city."""
    return price_text_quality(Tables(spark, tables_dir)["prices"])


def watchlist_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey coverage of each watchlist product."""
    t = Tables(spark, tables_dir)
    return watchlist_coverage(t["watchlist"], t["products"], typed_prices(t["prices"]))


def prices_parse_job(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed survey rows; rows with unreadable price text are also written,
    unchanged, to a quarantine table at ``quarantine_dir``."""
    raw = Tables(spark, tables_dir)["prices"]
    write_table(unreadable_prices(raw), quarantine_dir or work_dir(spark, "prices_quarantine"))
    return typed_prices(raw)


def city_price_index(partials: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Price level of each city on one scale: the mean, over the watchlist
    products it has readable prices for, of its city mean divided by the
    product's mean over all cities (1.0 = average; 1.2 = 20% dearer).

    Product means come from a window over each product's partial rows, so
    the survey behind the partials is read once.
    """
    rows = city_means(partials.join(watchlist_ids(watchlist), "product_id", "left_semi"))
    per_product = Window.partitionBy("product_id")
    product_avg = F.sum("price_sum").over(per_product).cast("double") / F.sum("price_cnt").over(per_product)
    ratios = (
        rows.select("*", product_avg.alias("product_avg"))
        .where(F.col("product_avg") > 0)
        .select(
            "city_id",
            ((F.col("price_sum").cast("double") / F.col("price_cnt")) / F.col("product_avg")).alias("ratio"),
        )
    )
    return ratios.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("product_cnt"), F.avg("ratio").alias("price_index")
    )


def city_price_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price level of each survey city relative to the product means."""
    t = Tables(spark, tables_dir)
    return city_price_index(city_product_partials(typed_prices(t["prices"])), t["watchlist"])


def monthly_city_price_index(history: DataFrame, watchlist: DataFrame, base_month: str = "2021-01") -> DataFrame:
    """Price level of each city per month on one scale, and its change.

    ``price_index`` is the mean, over the watchlist products that the city has
    prices for, of its mean price that month divided by the product's mean over
    all cities in ``base_month``; ``price_change`` the mean ratio to the month
    before, over the products it has prices for in both. Rows with equal
    obs_id are copies and count once; zero prices don't count.
    """
    rows = restrict_to_watchlist(history.withColumn("price", price_value(F.col("price"))), watchlist)
    rows = rows.where((F.col("price") > 0) & F.col("city_id").isNotNull() & F.col("obs_date").isNotNull())
    month = F.trunc(F.date_from_unix_date("obs_date"), "month").alias("month")
    monthly = rows.dropDuplicates(["obs_id"]).groupBy("city_id", "product_id", month).agg(
        F.sum("price").alias("price_sum"), F.count("price").alias("price_cnt")
    )
    # One row per product, city and month: product means come from a window over these.
    in_base = F.col("month") == F.lit(f"{base_month}-01").cast("date")
    product = Window.partitionBy("product_id")
    before = Window.partitionBy("city_id", "product_id").orderBy("month")
    mean = F.col("price_sum").cast("double") / F.col("price_cnt")
    base_cnt = F.nullif(F.sum(F.when(in_base, F.col("price_cnt"))).over(product), F.lit(0))
    base = F.sum(F.when(in_base, F.col("price_sum"))).over(product).cast("double") / base_cnt
    means = monthly.select("city_id", "product_id", "month", mean.alias("mean"), base.alias("base"))
    last = F.when(F.lag("month").over(before) == F.add_months("month", -1), F.lag("mean").over(before))
    return (
        means.select("*", last.alias("last"))
        .groupBy("city_id", "month")
        .agg(
            F.count(F.lit(1)).alias("product_cnt"),
            F.avg(F.col("mean") / F.col("base")).alias("price_index"),
            F.avg(F.col("mean") / F.col("last")).alias("price_change"),
        )
    )


def monthly_city_price_index_job(spark: SparkSession, tables_dir: str, base_month: str = "2021-01") -> DataFrame:
    """Price level of each survey city per month, and its change since the month before."""
    t = Tables(spark, tables_dir)
    return monthly_city_price_index(t["price_history"], t["watchlist"], base_month)


def price_outliers(prices: DataFrame) -> DataFrame:
    """Survey rows whose price lies more than one and a half times the distance of
    the quartiles below the lower or above the upper one, for their product and city.

    Quartiles are exact: the least price that a quarter, or three quarters, of the
    pair's rows don't exceed. They are read off the counts of its different
    prices, so a pair with many rows is no larger a task than its price range.
    """
    rows = prices.dropna(subset=["city_id", "product_id", "price"]).groupBy("city_id", "product_id", "price").agg(F.count(F.lit(1)).alias("rows"))
    pair = Window.partitionBy("city_id", "product_id")
    rows = rows.select("*", F.sum("rows").over(pair).alias("total"), F.sum("rows").over(pair.orderBy("price")).alias("up_to"))

    def quartile(quarters: int) -> Column:
        return F.min(F.when(F.col("up_to") * 4 >= F.col("total") * quarters, F.col("price"))).over(pair)

    limits = rows.select("*", quartile(1).alias("lower"), quartile(3).alias("upper"))
    reach = (F.col("upper") - F.col("lower")) * F.lit("1.5").cast("decimal(2,1)")
    limits = limits.select(
        "city_id", "product_id", "price", "rows",
        (F.col("lower") - reach).cast("decimal(20,3)").alias("low_limit"), (F.col("upper") + reach).cast("decimal(20,3)").alias("high_limit"),
    )
    found = limits.where((F.col("price") < F.col("low_limit")) | (F.col("price") > F.col("high_limit")))
    return found.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("row", "rows")


def price_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed prices outside the usual range of their product in their city."""
    return price_outliers(_prices(spark, tables_dir))
