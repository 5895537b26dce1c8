"""Dates held as days or milliseconds since 1970-01-01 (negative before 1970)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.rounding import exact_div

_EPOCH = dt.date(1970, 1, 1)

_DAY_MS = 86_400_000

# Days in four years: age is floor(days / 365.25) = floor(4 * days / 1461).
_FOUR_YEARS = 1461


def epoch_day(day: str | dt.date) -> int:
    """Days from 1970-01-01 to an ISO date string or a date."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return (day - _EPOCH).days


def birth_month(epoch_days: Column) -> Column:
    """Month 1-12 of the birth date; NULL stays NULL.

    ``date_from_unix_date`` works on whole days in the proleptic Gregorian
    calendar, so no time zone or 32-bit second overflow is involved.
    """
    return F.month(F.date_from_unix_date(epoch_days))


def age_years(birth_days: Column, as_of: str | dt.date) -> Column:
    """Age in whole years on ``as_of``: floor((as_of - birth) / 365.25).

    Computed exactly with integer floor division. Births after ``as_of``
    give negative ages; NULL gives NULL.
    """
    quarter_days = (F.lit(epoch_day(as_of)).cast("bigint") - birth_days.cast("bigint")) * 4
    below = quarter_days - F.pmod(quarter_days, F.lit(_FOUR_YEARS))
    return exact_div(below, F.lit(_FOUR_YEARS)).cast("int")


def utc_day(epoch_millis: Column) -> Column:
    """The UTC calendar day of a time in milliseconds, as days since 1970-01-01."""
    return exact_div(epoch_millis - F.pmod(epoch_millis, F.lit(_DAY_MS)), F.lit(_DAY_MS)).cast("int")
