"""Column expressions built only from Spark's own functions (no Python UDFs)."""

from marketlens.functions.dates import age_years, birth_month, epoch_day, utc_day
from marketlens.functions.parsing import (
    PRICE_TYPE,
    decimal_comma,
    plain_decimal,
    price_value,
    shop_id,
    strip_space,
)
from marketlens.functions.rounding import exact_div, half_up_mean, half_up_ratio
from marketlens.functions.text import ascii_prefixes, ascii_words, letter_words

__all__ = [
    "PRICE_TYPE",
    "age_years",
    "ascii_prefixes",
    "ascii_words",
    "birth_month",
    "decimal_comma",
    "epoch_day",
    "exact_div",
    "half_up_mean",
    "half_up_ratio",
    "letter_words",
    "plain_decimal",
    "price_value",
    "shop_id",
    "strip_space",
    "utc_day",
]
