"""User profile jobs: ages, birth months, per-location and per-country
demographics, the second report and its extreme cities.

The profile table is the largest input. Every job here aggregates it by a
low-cardinality key first (location, country, month, age) and only then
joins the small lookups, so joins never see profile rows. The country
filter is a semi join against the few matching country ids, which Spark
broadcasts, so the profile rows are filtered without a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import age_years, birth_month, half_up_mean, half_up_ratio, utc_day
from marketlens.operators import arg_least, unpivot_pairs
from marketlens.plans.common import DEFAULT_AS_OF, DEFAULT_COUNTRY, Tables

# Gender codes of the profile table.
MEN = 1
WOMEN = 2

OK_DEM_COLUMNS = [
    "city_name",
    "user_cnt",
    "age_avg",
    "men_cnt",
    "women_cnt",
    "men_share",
    "women_share",
]

# The criteria of extreme_cities, in report order.
CRITERIA = ["min_age_avg", "max_age_avg", "max_men_share", "max_women_share"]


def country_users(demography: DataFrame, countries: DataFrame, country: str) -> DataFrame:
    """Profile rows of every country id whose name equals ``country``
    exactly; no match gives no rows."""
    ids = countries.where(F.col("name") == F.lit(country)).select(
        F.col("country_id").alias("id_country")
    )
    return demography.join(ids, "id_country", "left_semi")


def user_ages(users: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """id, id_location, gender and age in whole years on ``as_of``."""
    return users.select(
        "id", "id_location", "gender", age_years(F.col("birth_date"), as_of).alias("age")
    )


def age_distribution(users: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Users per age (NULL and negative ages included)."""
    ages = users.select(age_years(F.col("birth_date"), as_of).alias("age"))
    return ages.groupBy("age").agg(F.count(F.lit(1)).alias("cnt"))


def _gender_counts() -> list:
    return [
        F.count(F.lit(1)).alias("user_cnt"),
        F.count_if(F.col("gender") == MEN).alias("men_cnt"),
        F.count_if(F.col("gender") == WOMEN).alias("women_cnt"),
    ]


def _shares() -> list:
    return [
        half_up_ratio(F.col("men_cnt"), F.col("user_cnt")).alias("men_share"),
        half_up_ratio(F.col("women_cnt"), F.col("user_cnt")).alias("women_share"),
    ]


def location_demography(users: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per id_location (as city_ok_id, NULL included): user count, mean age
    rounded half up to 2 places, and counts and shares of men and women."""
    age = age_years(F.col("birth_date"), as_of)
    g = users.groupBy(F.col("id_location").alias("city_ok_id")).agg(
        *_gender_counts(), F.sum(age).alias("age_sum"), F.count(age).alias("age_n")
    )
    return g.select(
        "city_ok_id",
        "user_cnt",
        half_up_mean(F.col("age_sum"), F.col("age_n")).cast("double").alias("age_avg"),
        "men_cnt",
        "women_cnt",
        *_shares(),
    )


def location_names(
    cities: DataFrame, city_map: DataFrame, eligible: DataFrame | None = None
) -> DataFrame:
    """Distinct (city_ok_id, city_name) pairs linked by the crosswalk.

    With ``eligible`` (a frame with ``city_id``, repeats allowed) only those
    survey cities are linked. Repeated lookup rows only repeat pairs, which
    the final ``distinct`` removes, so the lookups are not deduplicated
    first.
    """
    names = cities.select("city_name", "city_id")
    if eligible is not None:
        names = names.join(eligible.select("city_id"), "city_id", "left_semi")
    links = city_map.select("city_ok_id", "city_rs_id")
    return (
        links.join(names, links["city_rs_id"] == names["city_id"])
        .select("city_ok_id", "city_name")
        .distinct()
    )


def ok_dem(location_stats: DataFrame, names: DataFrame) -> DataFrame:
    """The second report: :func:`location_demography` rows named through
    the crosswalk, one row per (location, city name)."""
    return location_stats.join(names, "city_ok_id").select(*OK_DEM_COLUMNS)


def extreme_cities(report: DataFrame) -> DataFrame:
    """Four (criterion, city_name) rows: lowest and highest mean age,
    highest shares of men and of women in the second report.

    Rows with a NULL name or measure are ignored, ties go to the least name
    and a criterion with no row left gets a NULL name. One aggregation
    computes all four.
    """
    name = F.col("city_name")
    row = report.agg(
        arg_least(name, F.col("age_avg"))["label"].alias("min_age_avg"),
        arg_least(name, -F.col("age_avg"))["label"].alias("max_age_avg"),
        arg_least(name, -F.col("men_share"))["label"].alias("max_men_share"),
        arg_least(name, -F.col("women_share"))["label"].alias("max_women_share"),
    )
    return unpivot_pairs(row.select(*CRITERIA), "criterion", "city_name")


def birth_month_distribution(demography: DataFrame) -> DataFrame:
    """Users per birth month, NULL month for NULL dates, months ascending
    with NULL first."""
    counts = demography.groupBy(birth_month(F.col("birth_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    # At most 13 rows: sorted in one partition, with no sampling pass.
    return counts.repartition(1).sortWithinPartitions(F.col("month").asc_nulls_first())


def country_names(countries: DataFrame) -> DataFrame:
    """Distinct (country_id, country_name) rows."""
    return countries.select("country_id", F.col("name").alias("country_name")).distinct()


def _by_country_name(per_id: DataFrame, countries: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Re-keys an aggregate by id_country to country names and sums it."""
    names = country_names(countries)
    named = per_id.join(names, per_id["id_country"] == names["country_id"], "left")
    return named.groupBy("country_name", *keys).agg(*[F.sum(c).alias(c) for c in sums])


def birth_month_by_country(demography: DataFrame, countries: DataFrame) -> DataFrame:
    """Users per (country name, birth month); unknown or NULL ids give a
    NULL name, and ids sharing a name merge."""
    per_id = demography.groupBy("id_country", birth_month(F.col("birth_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return _by_country_name(per_id, countries, ["month"], ["cnt"])


def gender_share_by_country(demography: DataFrame, countries: DataFrame) -> DataFrame:
    """Users, men, women and their shares per country name."""
    per_id = demography.groupBy("id_country").agg(*_gender_counts())
    g = _by_country_name(per_id, countries, [], ["user_cnt", "men_cnt", "women_cnt"])
    return g.select("country_name", "user_cnt", "men_cnt", "women_cnt", *_shares())


def unmapped_locations(demography: DataFrame, city_map: DataFrame) -> DataFrame:
    """Locations with no crosswalk entry and their number of profile rows."""
    per_loc = (
        demography.where(F.col("id_location").isNotNull())
        .groupBy("id_location")
        .agg(F.count(F.lit(1)).alias("user_cnt"))
    )
    mapped = city_map.select(F.col("city_ok_id").alias("id_location")).distinct()
    return per_loc.join(mapped, "id_location", "left_anti")


def demography_repeats(demography: DataFrame) -> DataFrame:
    """Ids on two or more rows, with their rows and distinct versions.

    Identical rows are first collapsed with their count (a partial
    aggregate, so copies never travel), then versions are counted per id.
    """
    versions = (
        demography.where(F.col("id").isNotNull())
        .groupBy(*demography.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_id = versions.groupBy("id").agg(
        F.sum("copies").alias("row_cnt"), F.count(F.lit(1)).alias("version_cnt")
    )
    return per_id.where(F.col("row_cnt") >= 2)


def distinct_users_approx(demography: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct user ids per id_country (HyperLogLog++, relative
    standard deviation ``rsd``)."""
    return demography.groupBy("id_country").agg(
        F.approx_count_distinct("id", rsd).alias("users")
    )


# Job entry points: read the tables from ``tables_dir``.


def _users(t: Tables, country: str) -> DataFrame:
    return country_users(t["demography"], t["countries"], country)


def user_ages_job(
    spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Users of one country with location, gender code and age."""
    return user_ages(_users(Tables(spark, tables_dir), country), as_of)


def age_distribution_job(
    spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Users of one country per age."""
    return age_distribution(_users(Tables(spark, tables_dir), country), as_of)


def location_demography_job(
    spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Demographics per user location of one country."""
    return location_demography(_users(Tables(spark, tables_dir), country), as_of)


def birth_month_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per birth month read straight from the table files."""
    return birth_month_distribution(Tables(spark, tables_dir)["demography"])


def birth_month_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per country name and birth month."""
    t = Tables(spark, tables_dir)
    return birth_month_by_country(t["demography"], t["countries"])


def gender_share_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender counts and shares per country name."""
    t = Tables(spark, tables_dir)
    return gender_share_by_country(t["demography"], t["countries"])


def unmapped_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations the crosswalk cannot link."""
    t = Tables(spark, tables_dir)
    return unmapped_locations(t["demography"], t["city_map"])


def demography_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids found on several profile rows."""
    return demography_repeats(Tables(spark, tables_dir)["demography"])


def distinct_users_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per country id."""
    return distinct_users_approx(Tables(spark, tables_dir)["demography"])


def city_crosswalk(cities: DataFrame, city_map: DataFrame) -> DataFrame:
    """Survey cities with the location ids mapped to them; a city with none
    keeps one row with a NULL city_ok_id."""
    names = cities.select("city_name", "city_id")
    links = city_map.select("city_ok_id", "city_rs_id")
    # A (city_name, city_id, city_ok_id) row determines its pair of lookup
    # rows, so one distinct after the join removes repeated lookup rows.
    return (
        names.join(links, names["city_id"] == links["city_rs_id"], "left")
        .select("city_name", "city_id", "city_ok_id")
        .distinct()
    )


def city_crosswalk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey cities and their location ids."""
    t = Tables(spark, tables_dir)
    return city_crosswalk(t["cities"], t["city_map"])


def registration_month_distribution(demography: DataFrame) -> DataFrame:
    """Users per calendar month of registration (UTC), NULL times in a NULL
    month. Rows that arrive late keep the month of their own timestamp."""
    day = F.date_from_unix_date(utc_day(F.col("create_date")))
    return demography.groupBy(
        F.year(day).alias("reg_year"), F.month(day).alias("reg_month")
    ).agg(F.count(F.lit(1)).alias("cnt"))


def registration_month_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-ups per month."""
    return registration_month_distribution(Tables(spark, tables_dir)["demography"])


def login_region_distribution(users: DataFrame) -> DataFrame:
    """Users per region of last login (NULL region included)."""
    return users.groupBy("login_region").agg(F.count(F.lit(1)).alias("user_cnt"))


def login_region_distribution_job(
    spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Users of one country per login region."""
    return login_region_distribution(_users(Tables(spark, tables_dir), country))


def user_subtotals(demography: DataFrame, countries: DataFrame) -> DataFrame:
    """Users by country name, gender and birth month, with every subtotal.

    by_country, by_gender and by_month say which columns a row is grouped by, and
    so tell a subtotal from users whose value is NULL (no known country, no
    birth date). Users are counted once per combination; subtotals add up those counts.
    """
    counts = demography.groupBy("id_country", "gender", birth_month(F.col("birth_date")).alias("month")).agg(F.count(F.lit(1)).alias("users"))
    names = countries.select(F.col("country_id").alias("id_country"), F.col("name").alias("country_name")).distinct()
    ways = {"by_country": "country_name", "by_gender": "gender", "by_month": "month"}
    grouped = [(F.grouping(column) == 0).alias(way) for way, column in ways.items()]
    totals = counts.join(names, "id_country", "left").cube(*ways.values()).agg(*grouped, F.sum("users").alias("user_cnt"))
    return totals.select(*ways, *ways.values(), "user_cnt")


def user_subtotals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by country, gender and birth month with every subtotal."""
    t = Tables(spark, tables_dir)
    return user_subtotals(t["demography"], t["countries"])
