"""Price forecasts on made-up prices whose course is known, and on the survey."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from marketlens.functions import epoch_day
from marketlens.plans import forecast
from marketlens.sources.sinks import newest_version, read_report
from marketlens.sources.tables import SCHEMAS
from tests.conftest import data_dir


def survey(spark, rows):
    """Made-up observations of (day, city, product, price text), numbered in order."""
    full = [(i, 19_400, epoch_day(day) if isinstance(day, str) else day, c, p, price) for i, (day, c, p, price) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["price_history"])


def test_steady_growth_goes_on(spark):
    # Two cities, the second a fifth dearer; prices grow by 1 % a month.
    rows = [
        (f"{2021 + m // 12}-{m % 12 + 1:02d}-15", c, 7, f"{scale * 1.01**m:.2f}".replace(".", ","))
        for m in range(23) for c, scale in ((1, 1000), (2, 1200))
    ]
    got = forecast.price_forecast(forecast.dated_prices(survey(spark, rows)), "2022-11-30", 3).collect()
    assert {(r.city_id, r.month) for r in got} == {
        (c, day) for c in (1, 2) for day in (dt.date(2022, 12, 1), dt.date(2023, 1, 1), dt.date(2023, 2, 1))
    }
    for r in got:
        months = (r.month.year - 2021) * 12 + r.month.month - 1
        assert r.price_forecast == pytest.approx((1000 if r.city_id == 1 else 1200) * 1.01**months, rel=0.04)


def test_later_unreadable_and_undated_rows_change_nothing(spark):
    rows = [("2022-10-05", 1, 7, "10,00"), ("2022-11-30", 1, 7, "12"), ("2022-06-01", 2, 8, "99,9")]
    noise = [("2022-12-01", 1, 7, "500"), ("2022-12-01", 3, 9, "5"), (None, 1, 7, "70"), (0, 1, 7, "70"),
             ("2022-10-01", 1, 7, "n/a"), ("2022-10-01", 1, 7, "0"), ("2022-10-01", None, 7, "70"), ("2022-10-01", 1, None, "70")]

    def result(history):
        found = forecast.price_forecast(forecast.dated_prices(history), "2022-11-30", 2).collect()
        return {(r.city_id, r.product_id, r.month): r.price_forecast for r in found}

    clean, noisy = result(survey(spark, rows)), result(survey(spark, rows + noise))
    copies = result(survey(spark, rows).unionAll(survey(spark, rows)))
    assert len(clean) == 4 and clean.keys() == noisy.keys() == copies.keys()
    for key, price in clean.items():
        assert price > 0 and math.isclose(price, noisy[key], rel_tol=1e-9) and math.isclose(price, copies[key], rel_tol=1e-9)


@pytest.mark.parametrize("as_of", ["2022-11-30", "2022-08-31"])
def test_errors_are_measured_and_beat_repeating_the_latest_price(spark, scratch, as_of):
    tables = data_dir("sf0.01")
    for _ in range(2):
        got = forecast.price_forecast_job(spark, tables, scratch, as_of).collect()
    report = read_report(spark, newest_version(spark, f"{scratch}/accuracy"), forecast.ACCURACY_SCHEMA).first()

    guesses = {(r.city_id, r.product_id, r.month): r.price_forecast for r in got}
    assert len(guesses) == len(got)
    seen = forecast.dated_prices(spark.read.parquet(f"{tables}/price_history.parquet")).collect()
    end = epoch_day(as_of)
    latest = {}
    for r in sorted((r for r in seen if r.obs_date <= end), key=lambda r: (r.obs_date, r.obs_id)):
        latest[r.city_id, r.product_id] = float(r.price)
    assert {key[:2] for key in guesses} == latest.keys() and len(guesses) == 3 * len(latest)
    errors = []
    for r in seen:
        guess = guesses.get((r.city_id, r.product_id, dt.date(r.month // 12, r.month % 12 + 1, 1)))
        if r.obs_date > end and guess is not None:
            price = float(r.price)
            errors.append((abs(guess - price) / price, abs(latest[r.city_id, r.product_id] - price) / price))
    own, repeat = (sum(e) / len(errors) for e in zip(*errors))
    assert report.observations == len(errors)
    assert report.forecast_error == pytest.approx(own) and report.repeat_error == pytest.approx(repeat)
    assert own <= 0.7 * repeat
