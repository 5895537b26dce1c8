"""Exact means and ratios rounded half up (away from zero at the half).

``round(avg(x), 2)`` in Spark rounds a decimal mean twice (first to six
places) and a double mean once more in binary, so it can be off by one unit
in the last place. These helpers round the exact quotient with integer
division instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_div(num: Column, den: Column) -> Column:
    """Integral quotient of two integers or integral decimals, truncated."""
    return F.call_function("div", num, den)


def _half_up_units(units: Column, den: Column) -> Column:
    """round(units / den) half away from zero, as a whole number.

    ``units`` is an exact integral value (BIGINT or DECIMAL(38,0)) and ``den``
    a positive count.
    """
    twice_den = den.cast("decimal(38,0)") * 2
    mag = exact_div(F.abs(units) * 2 + den, twice_den)
    return F.when(units < 0, -mag).otherwise(mag)


def half_up_mean(total: Column, count: Column, scale: int = 2, total_scale: int = 0) -> Column:
    """Exact ``total / count`` rounded half up to ``scale`` places.

    ``total`` is an exact sum whose values carry ``total_scale`` decimals
    (an integer sum has 0, a sum of DECIMAL(18,2) prices has 2). Returns a
    DECIMAL(38, scale); NULL when ``count`` is 0 or NULL.
    """
    if scale < total_scale:
        raise ValueError("scale must not be below the scale of the total")
    if total_scale == 0:
        units = total.cast("decimal(38,0)") * F.lit(10**scale)
    else:
        units = (total * F.lit(10**scale)).cast("decimal(38,0)")
    whole = _half_up_units(units, count)
    value = (whole.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal(38,{scale})")
    return F.when(count > 0, value)


def half_up_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """Exact ``num / den`` of two counts rounded half up, as DOUBLE."""
    return half_up_mean(num, den, scale).cast("double")
