"""What surveyed products will cost in the coming months.

Most pairs of city and product are seldom observed, so none is forecast from
its own prices alone. The logarithm of a price is taken as the sum of

* the level of the product, of the city, and of the pair itself, the less its own
  the fewer observations it has;
* the product's yearly pace and its swing over the seasons, learned from how its
  prices moved within each city.

Only monthly means per pair reach the fit, so its groups are bounded by the number
of cities and months, however many observations the survey has.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import epoch_day, price_value
from marketlens.plans.common import Tables, work_dir
from marketlens.sources.sinks import add_version, store_report

#: How many observations' worth of doubt stands against a pace and a seasonal swing.
DOUBT = (0.3, 3.0, 3.0)

ACCURACY_SCHEMA = "observations long, forecast_error double, repeat_error double"
_FITTED = "city_id int, product_id int, cnt double, own double, product_level double, pace double, sine double, cosine double"


def dated_prices(history: DataFrame) -> DataFrame:
    """obs_id, obs_date, month (counted from year 0), city_id, product_id and price
    of each observation with a price and a day above 0; copies count once."""
    rows = history.select("obs_id", "obs_date", "city_id", "product_id", price_value(F.col("price")).alias("price"))
    rows = rows.where("price > 0 AND obs_date > 0").dropna(subset=["city_id", "product_id"]).dropDuplicates(["obs_id"])
    day = F.date_from_unix_date("obs_date")
    return rows.withColumn("month", F.year(day) * 12 + F.month(day) - 1)


def fit_product(cells: pd.DataFrame) -> pd.DataFrame:
    """Pace, seasonal swing and level of one product, from its monthly means.

    ``cells`` has city_id, product_id, years (before the forecast, so at most 0),
    cnt and log_price. Each city's rows come back as one, with the sum of what
    the product alone doesn't explain (``own``).
    """
    city, places = np.unique(cells["city_id"], return_inverse=True)
    cnt = cells["cnt"].to_numpy(float)
    per_city = np.bincount(places, cnt)

    def within_city(values: np.ndarray) -> np.ndarray:
        return values - (np.bincount(places, values * cnt) / per_city)[places]

    turn = 2 * np.pi * cells["years"].to_numpy()
    terms = np.column_stack([cells["years"], np.sin(turn), np.cos(turn)])
    moved = np.apply_along_axis(within_city, 0, terms)
    prices = cells["log_price"].to_numpy()
    weighted = (moved * cnt[:, None]).T
    pace, sine, cosine = slopes = np.linalg.solve(weighted @ moved + np.diag(DOUBT), weighted @ within_city(prices))
    levels = prices - terms @ slopes
    product_level = np.average(levels, weights=cnt)
    return pd.DataFrame({
        "city_id": city, "product_id": cells["product_id"].iloc[0], "cnt": per_city,
        "own": np.bincount(places, (levels - product_level) * cnt),
        "product_level": product_level, "pace": pace, "sine": sine, "cosine": cosine,
    })


def _month_of(as_of: str) -> int:
    day = dt.date.fromisoformat(as_of)
    return day.year * 12 + day.month - 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))


def price_forecast(prices: DataFrame, as_of: str, months: int) -> DataFrame:
    """city_id, product_id, month (its first day) and price_forecast for the
    ``months`` calendar months after that of ``as_of``.

    ``prices`` are :func:`dated_prices`; those after ``as_of`` are not used. Every
    pair observed until then gets a forecast.
    """
    now = _month_of(as_of)
    known = prices.where(F.col("obs_date") <= epoch_day(as_of))
    cells = known.groupBy("city_id", "product_id", ((F.col("month") - now) / 12).alias("years")).agg(
        F.count(F.lit(1)).alias("cnt"), F.avg(F.ln(F.col("price").cast("double"))).alias("log_price")
    )
    pairs = cells.groupBy("product_id").applyInPandas(fit_product, _FITTED)
    city = Window.partitionBy("city_id")
    pairs = pairs.withColumn("city_level", F.sum("own").over(city) / (F.sum("cnt").over(city) + 1))
    level = F.expr("product_level + city_level + (own - cnt * city_level) / (cnt + 1)")
    ahead = pairs.select("*", level.alias("level"), F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead"))
    turn = F.col("ahead") * (2 * np.pi / 12)
    log_price = F.col("level") + F.col("pace") * F.col("ahead") / 12 + F.col("sine") * F.sin(turn) + F.col("cosine") * F.cos(turn)
    return ahead.select("city_id", "product_id", _first_day(F.col("ahead") + now).alias("month"), F.exp(log_price).alias("price_forecast"))


def forecast_accuracy(prices: DataFrame, forecast: DataFrame, as_of: str) -> DataFrame:
    """One row: how many later ``prices`` have a forecast, its mean error as a share of
    the price, and that of repeating the pair's latest price instead."""
    end = epoch_day(as_of)
    latest = prices.where(F.col("obs_date") <= end).groupBy("city_id", "product_id")
    latest = latest.agg(F.max_by("price", F.struct("obs_date", "obs_id")).alias("latest_price"))
    later = prices.where(F.col("obs_date") > end).select("city_id", "product_id", _first_day(F.col("month")).alias("month"), "price")
    both = later.join(forecast, ["city_id", "product_id", "month"]).join(latest, ["city_id", "product_id"])

    def error(guess: str) -> Column:
        price = F.col("price").cast("double")
        return F.avg(F.abs(F.col(guess).cast("double") - price) / price)

    return both.agg(
        F.count(F.lit(1)).alias("observations"), error("price_forecast").alias("forecast_error"), error("latest_price").alias("repeat_error")
    )


def price_forecast_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = "2022-11-30", months: int = 3
) -> DataFrame:
    """Stores the forecast in ``out_dir``/forecast and returns it as stored.

    Its error on what was observed since, beside that of repeating the latest
    price, is stored as a report in ``out_dir``/accuracy.
    """
    out_dir = (out_dir or work_dir(spark, "price_forecast")).rstrip("/")
    prices = dated_prices(Tables(spark, tables_dir)["price_history"])
    rows = price_forecast(prices, as_of, months)
    stored = spark.read.schema(rows.schema).parquet(add_version(spark, f"{out_dir}/forecast", rows.write.parquet))
    store_report(forecast_accuracy(prices, stored, as_of), f"{out_dir}/accuracy", ACCURACY_SCHEMA)
    return stored
