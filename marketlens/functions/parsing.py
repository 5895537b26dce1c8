"""Parsing of exported text: prices with a decimal comma and shop ids.

Exports are read as text and typed here with ``try_cast`` guarded by a shape
check, so dirty values become NULL instead of failing the job (Spark runs with
ANSI mode on by default, where a plain ``cast`` raises).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type of every parsed price: two decimal places, exact arithmetic.
PRICE_TYPE = "decimal(18,2)"

# Characters removed around values: ASCII white space.
WHITE_SPACE = " \t\n\r\f\x0b"

DIGITS = "0123456789"


def strip_space(text: Column) -> Column:
    """Text without surrounding white space."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def decimal_comma(text: Column) -> Column:
    """Text with every comma replaced by a dot, nothing else changed."""
    return F.translate(text, ",", ".")


def plain_decimal(text: Column, dtype: str = PRICE_TYPE) -> Column:
    """Reads text made of digits with at most one dot as a decimal.

    The value is rounded half up to the scale of ``dtype``; anything else
    (empty text, a lone dot, signs, exponents, inner spaces, letters) and
    values too large for ``dtype`` give NULL. The shape test uses
    ``translate`` rather than a regular expression: removing the digits
    must leave nothing or a single dot.
    """
    rest = F.translate(text, DIGITS, "")
    shaped = (text != "") & (text != ".") & ((rest == "") | (rest == "."))
    return F.when(shaped, text.try_cast(dtype))


def price_value(price_text: Column, dtype: str = PRICE_TYPE) -> Column:
    """Price text as exported (decimal comma or dot, padded) to a decimal."""
    return plain_decimal(strip_space(decimal_comma(price_text)), dtype)


def shop_id(id_text: Column) -> Column:
    """A shop id: ASCII digits once surrounding white space is removed.

    Leading zeros are allowed (``007`` is 7). Any other text, including
    ``12.0``, ``12a``, the empty string and header lines, gives NULL.
    """
    t = strip_space(id_text)
    digits_only = (t != "") & (F.translate(t, DIGITS, "") == "")
    return F.when(digits_only, t.try_cast("bigint"))
