"""The three linked reports and the job that produces them.

1. ``price_stat``: price statistics per watchlist product.
2. ``ok_dem``: for users of one country in cities priced above average on a
   watchlist product, per city: users, mean age, men and women.
3. ``product_stat``: for the cities of ``ok_dem`` with the youngest and
   oldest users and the highest shares of men and of women, the cheapest
   and dearest product and the price gap.

``restrict=False`` gives the readings in which the watchlist and the
above-average filter select nothing (every product, every mapped city).

:func:`city_price_report` runs the steps in order and stores each report
as one ``;``-separated file with a header; each step reads the previous
report back with declared types. What a step was made from (tables, country,
date, reading) is stored with it, and a step is skipped only if that is the
same and no earlier step ran again, so a failed run resumes where it stopped.
Each output has a folder of its own; ``newest_version`` finds the last one.

All three reports need only the survey's (city, product) partial aggregate
(rows, readable prices, sum, lowest and highest price per pair), never the
survey rows themselves. The survey is therefore scanned and shuffled once:
the job stores that aggregate as its first step, and every report is
computed from the stored table, whose size is bounded by cities x products
whatever the volume of the survey.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import ranked_top
from marketlens.plans.common import DEFAULT_AS_OF, DEFAULT_COUNTRY, Tables, cut_lineage, work_dir
from marketlens.functions import age_years
from marketlens.plans.demography import (
    country_users,
    extreme_cities,
    location_demography,
    location_names,
    ok_dem,
)
from marketlens.plans.prices import (
    above_average_city_products,
    above_average_pairs,
    city_price_index,
    city_product_partials,
    price_stat,
    product_stats_from_partials,
    typed_prices,
    watchlist_ids,
)
from marketlens.plans.products import product_stat
from marketlens.sources.sinks import add_version, newest_version, read_report, store_report, write_report, write_table

PRICE_STAT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("min_price", T.DecimalType(18, 2)),
        T.StructField("max_price", T.DecimalType(18, 2)),
        T.StructField("price_avg", T.DecimalType(18, 2)),
    ]
)

OK_DEM_SCHEMA = T.StructType(
    [
        T.StructField("city_name", T.StringType()),
        T.StructField("user_cnt", T.LongType()),
        T.StructField("age_avg", T.DoubleType()),
        T.StructField("men_cnt", T.LongType()),
        T.StructField("women_cnt", T.LongType()),
        T.StructField("men_share", T.DoubleType()),
        T.StructField("women_share", T.DoubleType()),
    ]
)

PRODUCT_STAT_SCHEMA = T.StructType(
    [
        T.StructField("city_name", T.StringType()),
        T.StructField("cheapest_product_name", T.StringType()),
        T.StructField("most_expensive_product_name", T.StringType()),
        T.StructField("price_difference", T.DecimalType(18, 2)),
    ]
)


def ok_dem_order() -> list:
    """Row order of the stored second report."""
    return [F.col("user_cnt").desc(), F.col("city_name").asc()]


def first_report(partials: DataFrame, watchlist: DataFrame, restrict: bool) -> DataFrame:
    """``price_stat`` from the survey partials."""
    rows = partials.join(watchlist_ids(watchlist), "product_id", "left_semi") if restrict else partials
    return product_stats_from_partials(rows)


def second_report(t: Tables, eligible: DataFrame | None, country: str, as_of: str) -> DataFrame:
    """``ok_dem`` from the tables and the eligible cities (a frame with
    ``city_id``; None links every city)."""
    names = location_names(t["cities"], t["city_map"], eligible)
    users = country_users(t["demography"], t["countries"], country)
    return ok_dem(location_demography(users, as_of), names)


def third_report(t: Tables, partials: DataFrame, second: DataFrame) -> DataFrame:
    """``product_stat`` from the tables, the survey partials and the second report."""
    return product_stat(partials, t["cities"], t["products"], extreme_cities(second))


@dataclass(frozen=True)
class ReportPaths:
    """Where the survey partials and the three reports are stored."""

    partials: str
    price_stat: str
    ok_dem: str
    product_stat: str

    @classmethod
    def under(cls, folder: str) -> ReportPaths:
        """The standard layout of the outputs inside one folder."""
        folder = folder.rstrip("/")
        return cls(
            f"{folder}/survey_partials",
            f"{folder}/price_stat",
            f"{folder}/ok_dem",
            f"{folder}/product_stat",
        )


def city_price_report(
    spark: SparkSession,
    tables: str | Mapping[str, str],
    out: str | ReportPaths,
    country: str = DEFAULT_COUNTRY,
    as_of: str = DEFAULT_AS_OF,
    restrict: bool = True,
    fmt: str = "auto",
) -> DataFrame:
    """Runs the three reports in order and returns the stored third report.

    ``tables`` is a folder of input tables or a mapping from table name to
    path; ``out`` a folder for the three reports or their paths. Steps that
    an earlier run finished with the same parameters are skipped.
    """
    t = Tables(spark, tables, fmt) if isinstance(tables, str) else Tables(spark, None, fmt, tables)
    paths = ReportPaths.under(out) if isinstance(out, str) else out
    made_from = {"tables": tables if isinstance(tables, str) else dict(tables), "format": fmt}
    changed = False

    def step(path: str, write: Callable[[str], None], **parameters: object) -> str:
        nonlocal changed
        made_from.update(parameters)
        wanted = json.dumps(made_from, sort_keys=True, default=str)
        stored = None if changed else newest_version(spark, path, wanted)
        changed = stored is None
        return stored or add_version(spark, path, write, wanted)

    stored = step(paths.partials, lambda to: write_table(city_product_partials(typed_prices(t["prices"])), to))
    partials = spark.read.parquet(stored)

    def write_first(to: str) -> None:
        write_report(first_report(partials, t["watchlist"], restrict), to)

    stats = read_report(spark, step(paths.price_stat, write_first, restrict=restrict), PRICE_STAT_SCHEMA)

    def write_second(to: str) -> None:
        eligible = above_average_city_products(partials, stats) if restrict else None
        write_report(second_report(t, eligible, country, as_of), to, ok_dem_order())

    second = read_report(spark, step(paths.ok_dem, write_second, country=country, as_of=as_of), OK_DEM_SCHEMA)
    stored = step(paths.product_stat, lambda to: write_report(third_report(t, partials, second), to))
    return read_report(spark, stored, PRODUCT_STAT_SCHEMA)


# Job entry points: read the tables from ``tables_dir``.


def _eligible(t: Tables, partials: DataFrame) -> DataFrame:
    """Cities above average on a watchlist product, from survey partials."""
    return above_average_pairs(partials.join(watchlist_ids(t["watchlist"]), "product_id", "left_semi"))


def price_stat_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, restrict: bool = True
) -> DataFrame:
    """Writes the first report and returns it as stored."""
    t = Tables(spark, tables_dir)
    stats = price_stat(typed_prices(t["prices"]), t["watchlist"], restrict)
    return store_report(stats, out_dir or work_dir(spark, "price_stat"), PRICE_STAT_SCHEMA)


def price_stat_unrestricted_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The first report over every product, written and returned as stored."""
    return price_stat_job(spark, tables_dir, out_dir, restrict=False)


def ok_dem_rows(
    spark: SparkSession,
    tables_dir: str,
    restrict: bool = True,
    country: str = DEFAULT_COUNTRY,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """The second report's rows, not stored. The unrestricted reading reads
    no prices; the restricted one reads the survey once."""
    t = Tables(spark, tables_dir)
    eligible = None
    if restrict:
        eligible = _eligible(t, city_product_partials(typed_prices(t["prices"])))
    return second_report(t, eligible, country, as_of)


def ok_dem_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    restrict: bool = True,
    country: str = DEFAULT_COUNTRY,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Writes the second report (by user_cnt descending, then city_name) and
    returns it as stored."""
    rows = ok_dem_rows(spark, tables_dir, restrict, country, as_of)
    return store_report(rows, out_dir or work_dir(spark, "ok_dem"), OK_DEM_SCHEMA, ok_dem_order())


def ok_dem_unrestricted_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    country: str = DEFAULT_COUNTRY,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """The second report over every mapped city, written and returned."""
    return ok_dem_job(spark, tables_dir, out_dir, False, country, as_of)


def ok_dem_top_cities_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest cities of the second report, ranked."""
    order = [
        F.col("user_cnt").desc_nulls_last(),
        F.col("city_name").asc_nulls_last(),
        F.col("age_avg").asc_nulls_last(),
        F.col("men_cnt").asc_nulls_last(),
        F.col("women_cnt").asc_nulls_last(),
    ]
    return ranked_top(ok_dem_rows(spark, tables_dir), n, order)


def extreme_cities_job(spark: SparkSession, tables_dir: str, restrict: bool = True) -> DataFrame:
    """The four extreme cities of the second report."""
    return extreme_cities(ok_dem_rows(spark, tables_dir, restrict))


def extreme_cities_unrestricted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four extreme cities of the unrestricted second report."""
    return extreme_cities_job(spark, tables_dir, restrict=False)


def product_stat_rows(spark: SparkSession, tables_dir: str, restrict: bool = True) -> DataFrame:
    """The third report's rows, not stored. The survey partials feed both
    the eligible cities and the extremes, so they are materialized once
    (they are small) and the survey is read once."""
    t = Tables(spark, tables_dir)
    partials = cut_lineage(city_product_partials(typed_prices(t["prices"])))
    eligible = _eligible(t, partials) if restrict else None
    second = second_report(t, eligible, DEFAULT_COUNTRY, DEFAULT_AS_OF)
    return third_report(t, partials, second)


def product_stat_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, restrict: bool = True
) -> DataFrame:
    """Writes the third report and returns it as stored."""
    rows = product_stat_rows(spark, tables_dir, restrict)
    return store_report(rows, out_dir or work_dir(spark, "product_stat"), PRODUCT_STAT_SCHEMA)


def product_stat_unrestricted_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The unrestricted third report, written and returned."""
    return product_stat_job(spark, tables_dir, out_dir, restrict=False)


def city_price_report_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    country: str = DEFAULT_COUNTRY,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """The three-report job; returns the third report."""
    return city_price_report(spark, tables_dir, out_dir or work_dir(spark, "city_price_report"), country, as_of)


def city_price_report_unrestricted_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    country: str = DEFAULT_COUNTRY,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """The three-report job with no filters; returns the third report."""
    out = out_dir or work_dir(spark, "city_price_report_unrestricted")
    return city_price_report(spark, tables_dir, out, country, as_of, restrict=False)


def location_price_demography(
    t: Tables, partials: DataFrame, country: str = DEFAULT_COUNTRY, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Per user location of one country and each survey city it maps to:
    the location's users, mean age and gender shares beside the city's
    price index (NULL when the city has no watchlist prices).

    Both halves are aggregated first (locations from the profiles, cities
    from the survey partials); only the aggregates meet in the joins.
    """
    users = country_users(t["demography"], t["countries"], country)
    stats = location_demography(users, as_of)
    links = t["city_map"].select("city_ok_id", F.col("city_rs_id").alias("city_id"))
    cities = t["cities"].select("city_id", "city_name")
    pairs = links.join(cities, "city_id").distinct()
    index = city_price_index(partials, t["watchlist"]).select("city_id", "price_index")
    return (
        stats.join(pairs, "city_ok_id")
        .join(index, "city_id", "left")
        .select(
            "city_ok_id",
            "city_id",
            "city_name",
            "user_cnt",
            "age_avg",
            "men_share",
            "women_share",
            "price_index",
        )
    )


def location_price_demography_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demographics of each mapped user location beside its city's price level."""
    t = Tables(spark, tables_dir)
    return location_price_demography(t, city_product_partials(typed_prices(t["prices"])))


def age_band_price_exposure(
    t: Tables,
    partials: DataFrame,
    country: str = DEFAULT_COUNTRY,
    as_of: str = DEFAULT_AS_OF,
    band_years: int = 10,
) -> DataFrame:
    """Users of one country by age band and by the price-level band of the
    survey city they live in, to see which age groups live in dearer cities.

    age_band is the age rounded down to a multiple of ``band_years`` (NULL
    for an unknown birth date); index_band is the city's price index rounded
    down to a tenth (NULL when the city has no watchlist prices); it is rounded
    to six places first, so that the order of summation can't move a city. A location
    linked to two cities counts its users for both; unlinked locations take
    no part. Users are counted per (location, age band) before any join.
    """
    users = country_users(t["demography"], t["countries"], country)
    age = age_years(F.col("birth_date"), as_of)
    band = age - F.pmod(age, F.lit(band_years))
    per_location = users.groupBy(
        F.col("id_location").alias("city_ok_id"), band.alias("age_band")
    ).agg(F.count(F.lit(1)).alias("user_cnt"))
    links = t["city_map"].select("city_ok_id", F.col("city_rs_id").alias("city_id"))
    pairs = links.join(t["cities"].select("city_id"), "city_id").distinct()
    index = city_price_index(partials, t["watchlist"]).select(
        "city_id", (F.floor(F.round("price_index", 6) * 10) / 10).alias("index_band")
    )
    return (
        per_location.join(pairs, "city_ok_id")
        .join(index, "city_id", "left")
        .groupBy("age_band", "index_band")
        .agg(F.sum("user_cnt").alias("user_cnt"))
    )


def age_band_price_exposure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per age band and city price-level band."""
    t = Tables(spark, tables_dir)
    return age_band_price_exposure(t, city_product_partials(typed_prices(t["prices"])))


def price_demography_correlation(partials: DataFrame, users: DataFrame, city_map: DataFrame, as_of: str) -> DataFrame:
    """For each product, how its mean price in a city goes with the mean age of
    the city's users and with the share of men among them (Pearson).

    A user location that is linked to two cities counts for both. A correlation
    is NULL where prices, ages or shares don't differ between the cities.
    """
    age = age_years(F.col("birth_date"), as_of)
    by_location = users.groupBy(F.col("id_location").alias("city_ok_id")).agg(
        F.sum(age).alias("age_sum"), F.count(age).alias("age_cnt"),
        F.count_if(F.col("gender") == 1).alias("men_cnt"), F.count(F.lit(1)).alias("user_cnt"),
    )
    links = city_map.select("city_ok_id", F.col("city_rs_id").alias("city_id")).distinct()
    sums = [F.sum(c).alias(c) for c in ("age_sum", "age_cnt", "men_cnt", "user_cnt")]
    cities = by_location.join(links, "city_ok_id").groupBy("city_id").agg(*sums).where("age_cnt > 0")
    cities = cities.select(
        "city_id", (F.col("age_sum") / F.col("age_cnt")).alias("age"), (F.col("men_cnt") / F.col("user_cnt")).alias("men")
    )
    # Whole hundredths divide to the same double wherever the means are equal.
    mean = (F.col("price_sum") * 100).cast("long") / F.col("price_cnt")
    prices = partials.where(F.col("product_id").isNotNull() & (F.col("price_cnt") > 0))
    rows = prices.select("city_id", "product_id", mean.alias("mean")).join(cities, "city_id", "left")
    price = F.when(F.col("age").isNotNull(), F.col("mean"))

    def correlation(other: str) -> Column:
        differ = (F.min(price) < F.max(price)) & (F.min(other) < F.max(other))
        return F.when(differ, F.corr(price, F.col(other)))

    return rows.groupBy("product_id").agg(
        F.count("age").alias("city_cnt"), correlation("age").alias("age_corr"), correlation("men").alias("men_corr")
    )


def price_demography_correlation_job(
    spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Whether cities where a product is dearer have older users or more men."""
    t = Tables(spark, tables_dir)
    users = country_users(t["demography"], t["countries"], country)
    return price_demography_correlation(city_product_partials(typed_prices(t["prices"])), users, t["city_map"], as_of)
