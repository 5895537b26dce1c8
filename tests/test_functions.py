"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions import age_years, birth_month, half_up_mean, half_up_ratio, price_value, shop_id
from marketlens.functions.text import ascii_prefixes, letter_words

PRICE_SHAPE = re.compile(r"[0-9]*\.?[0-9]*")


def expected_price(text):
    if text is None:
        return None
    t = text.replace(",", ".").strip(" \t\n\r\f\x0b")
    if t in ("", ".") or not PRICE_SHAPE.fullmatch(t):
        return None
    v = Decimal(t).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return v if v < Decimal(10) ** 16 else None


def test_price_text_cases(spark):
    # Made-up price texts covering the export's shapes and junk.
    cases = ["59,90", "59.90", "59", "59,9", " 59,90 ", "1 234,00", "", "n/a", "-", None,
             "1,005", "5.", ".5", ".", "1e3", "+5", "-5", "1.2.3", "00012,50", "\t7,25\n",
             "12345678901234567890"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r.v for r in df.select(price_value(F.col("t")).alias("v")).collect()]
    assert got == [expected_price(c) for c in cases]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789,. an/-\t", max_size=8), min_size=1, max_size=30))
def test_price_value_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(price_value(F.col("t")).alias("v")).collect()]
    assert got == [expected_price(t) for t in texts]


def test_shop_ids(spark):
    cases = ["123", "00123", " 7", "7 ", "12a", "12.0", "", "product_id", None, "0"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r.v for r in df.select(shop_id(F.col("t")).alias("v")).collect()]
    assert got == [123, 123, 7, 7, None, None, None, None, None, 0]


def half_up(num: int, den: int, places: int = 2) -> Decimal:
    return (Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_half_up_mean_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r.v for r in df.select(half_up_mean(F.col("s"), F.col("n")).alias("v")).collect()]
    exp = []
    for s, n in pairs:
        q = (Decimal(abs(s)) / Decimal(n)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        exp.append(-q if s < 0 else q)
    assert got == exp


def test_half_up_on_ties_and_decimals(spark):
    df = spark.createDataFrame(
        [(Decimal("120.15"), 2), (Decimal("0.05"), 2), (Decimal("1.00"), 3), (Decimal("2.00"), 3)],
        "s decimal(28,2), n long",
    )
    got = [r.v for r in df.select(half_up_mean(F.col("s"), F.col("n"), 2, 2).alias("v")).collect()]
    assert got == [Decimal("60.08"), Decimal("0.03"), Decimal("0.33"), Decimal("0.67")]
    r = spark.createDataFrame([(1, 3), (2, 3), (1, 8)], "m long, n long")
    assert [x.v for x in r.select(half_up_ratio(F.col("m"), F.col("n")).alias("v")).collect()] == [0.33, 0.67, 0.13]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(-40000, 40000), min_size=1, max_size=50))
def test_age_and_month_match_calendar(spark, days):
    as_of = dt.date(2023, 3, 1)
    df = spark.createDataFrame([(d,) for d in days], "b int")
    got = df.select(age_years(F.col("b"), as_of).alias("a"), birth_month(F.col("b")).alias("m")).collect()
    epoch = dt.date(1970, 1, 1)
    for d, r in zip(days, got):
        assert r.a == math.floor(Decimal((as_of - epoch).days - d) / Decimal("365.25"))
        assert r.m == (epoch + dt.timedelta(days=d)).month


def test_word_extraction(spark):
    # Made-up line with digits, apostrophes, accents, Cyrillic, full-width
    # letters, a ligature and the Kelvin sign.
    line = "It's re-entry 4ever ab_c naïve Привет ＡＢＣＤ ﬁne Kelvin Kel"
    df = spark.createDataFrame([(line,)], "v string")
    r = df.select(ascii_prefixes(F.col("v")).alias("p"), letter_words(F.col("v")).alias("w")).first()
    assert r.p == ["ent", "eve", "elv", "Kel"]
    assert r.w == ["It", "s", "re", "entry", "ever", "ab", "c", "naïve", "Привет", "ＡＢＣＤ", "ﬁne", "Kelvin", "Kel"]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 10**15), st.integers(1, 10**7)),
        min_size=1,
        max_size=40,
    )
)
def test_half_up_mean_of_price_sums(spark, pairs):
    rows = [(Decimal(cents).scaleb(-2), n) for cents, n in pairs]
    df = spark.createDataFrame(rows, "s decimal(28,2), n long")
    got = [r.v for r in df.select(half_up_mean(F.col("s"), F.col("n"), 2, 2).alias("v")).collect()]
    assert got == [(s / Decimal(n)).quantize(Decimal("0.01"), ROUND_HALF_UP) for s, n in rows]
