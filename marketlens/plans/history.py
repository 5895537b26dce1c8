"""The dated price survey: price lists as of any day, and how they change.

Most questions need one price per city, product and day, that of the day's
last observation. :func:`daily_prices` reduces the survey to these first, so
what is ordered by time has at most one row per calendar day and pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import epoch_day, price_value, utc_day
from marketlens.operators import latest_before
from marketlens.plans.common import Tables
from marketlens.plans.prices import restrict_to_watchlist


def daily_prices(history: DataFrame) -> DataFrame:
    """city_id, product_id, obs_date (days since 1970) and price: on each day
    observed, the price of the greatest obs_id.

    Rows without a readable price or with a placeholder for a date (0) don't count."""
    rows = history.select("city_id", "product_id", "obs_date", "obs_id", price_value(F.col("price")).alias("price"))
    rows = rows.dropna(subset=["city_id", "product_id", "obs_date", "price"]).where("obs_date != 0")
    return rows.groupBy("city_id", "product_id", "obs_date").agg(F.max_by("price", "obs_id").alias("price"))


def price_periods(history: DataFrame) -> DataFrame:
    """The price list as periods of unchanged price: valid_from, valid_to (NULL
    for the last), price and the days on which it was observed.

    A period ends where another price is observed; days without observation don't end it.
    """
    pair = Window.partitionBy("city_id", "product_id")
    days = pair.orderBy("obs_date")
    begins = F.coalesce(F.col("price") != F.lag("price").over(days), F.lit(True))
    rows = daily_prices(history).withColumn("begins", begins.cast("int"))
    rows = rows.withColumn("period", F.sum("begins").over(days))
    periods = rows.groupBy("city_id", "product_id", "period").agg(
        F.min("obs_date").alias("first_day"), F.min("price").alias("price"), F.count(F.lit(1)).alias("observed_days")
    )
    following = F.lead("first_day").over(pair.orderBy("first_day"))
    return periods.select(
        "city_id", "product_id", F.date_from_unix_date("first_day").alias("valid_from"),
        F.date_from_unix_date(following - 1).alias("valid_to"), "price", "observed_days",
    )


def price_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each product cost in each city, as periods of unchanged price."""
    return price_periods(Tables(spark, tables_dir)["price_history"])


def price_at_registration(demography: DataFrame, city_map: DataFrame, history: DataFrame, watchlist: DataFrame) -> DataFrame:
    """What each watchlist product cost in a user's city when the user
    registered: the latest price observed on an earlier day.

    Prices are looked up once for each city and day on which anybody
    registered, then given to the users, so the number of look-ups is bounded
    by the calendar and not by the users.
    """
    links = city_map.select(F.col("city_ok_id").alias("id_location"), F.col("city_rs_id").alias("city_id")).distinct()
    users = demography.select(F.col("id").alias("user_id"), utc_day(F.col("create_date")).alias("registered"), "id_location").dropna()
    users = users.join(links, "id_location").select("user_id", "registered", "city_id")
    prices = daily_prices(restrict_to_watchlist(history, watchlist))
    asked = users.select("city_id", "registered").distinct().join(prices.select("city_id", "product_id").distinct(), "city_id")
    asked = asked.select("city_id", "product_id", "registered")
    known = latest_before(asked, prices, ["city_id", "product_id"], "registered", "obs_date")
    return users.distinct().join(known, ["city_id", "registered"]).select(
        "user_id", F.date_from_unix_date("registered").alias("registered_on"), "city_id", "product_id",
        F.date_from_unix_date("obs_date").alias("obs_date"), "price",
    )


def price_at_registration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What watchlist products cost in each user's city when the user registered."""
    t = Tables(spark, tables_dir)
    return price_at_registration(t["demography"], t["city_map"], t["price_history"], t["watchlist"])


def price_list_changes(history: DataFrame, from_date: str, to_date: str, max_age: int = 180) -> DataFrame:
    """Prices added, changed and withdrawn between the price lists of two days.

    A day's list has the latest price of each city and product among the rows
    exported by that day and observed at most ``max_age`` days before it. Both
    lists come from one pass over the survey.
    """

    def listed(day: str) -> Column:
        end = epoch_day(day)
        return (F.col("export_date") <= end) & F.col("obs_date").between(end - max_age, end)

    rows = history.where(listed(from_date) | listed(to_date))
    rows = rows.select("*", price_value(F.col("price")).alias("value")).dropna(subset=["city_id", "product_id", "value"])
    seen = F.struct("obs_date", "obs_id")
    lists = rows.groupBy("city_id", "product_id").agg(
        F.max_by("value", F.when(listed(from_date), seen)).alias("old_price"), F.max_by("value", F.when(listed(to_date), seen)).alias("new_price")
    )
    change = F.when(F.col("old_price").isNull(), "added").when(F.col("new_price").isNull(), "withdrawn").otherwise("changed")
    lists = lists.where(~F.col("old_price").eqNullSafe(F.col("new_price")))
    return lists.select("city_id", "product_id", change.alias("change"), "old_price", "new_price")


def price_list_changes_job(
    spark: SparkSession, tables_dir: str, from_date: str = "2022-02-28", to_date: str = "2023-02-27", max_age: int = 180
) -> DataFrame:
    """What changed in the price list between two survey exports."""
    return price_list_changes(Tables(spark, tables_dir)["price_history"], from_date, to_date, max_age)
