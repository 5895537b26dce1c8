"""Known answers on small hand-made tables, read from Parquet and from the
delimited text exports."""

from __future__ import annotations

from decimal import Decimal

import pytest

from marketlens.sources import newest_version
from marketlens.plans import demography, external, prices, report, shop, words
from marketlens.plans.report import city_price_report
from tests.golden import write_parquet_tables, write_text_tables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    text = write_text_tables(str(tmp_path_factory.mktemp("text")))
    return write_parquet_tables(spark, text, str(tmp_path_factory.mktemp("parquet")))


@pytest.fixture(scope="module")
def text_tables(tables, tmp_path_factory):
    return write_text_tables(str(tmp_path_factory.mktemp("text2")))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_prefix_count(spark, tables):
    got = rows(words.prefix_count_job(spark, tables))
    assert got == [("abc", 1), ("abd", 1), ("caf", 1), ("end", 1), ("ent", 1), ("eve", 1), ("the", 4)]


def test_product_price_join(spark, tables, scratch):
    got = rows(shop.product_price_join_job(spark, tables, scratch))
    assert got == sorted([
        (0, "water", "5"),
        (1, "milk", "59.90"),
        (2, "bread; rye", "30.5"),
        (2, "bread; rye", "32.00"),
        (2, 'bread "white"', "30.5"),
        (2, 'bread "white"', "32.00"),
        (10, "tea", "n/a"),
    ])
    written = sorted(r.value for r in spark.read.text(scratch + "/lines").collect())
    assert "2\tbread; rye\t30.5" in written and len(written) == 7


def test_birth_months(spark, tables):
    got = [tuple(r) for r in external.birth_month_distribution_job(spark, tables).collect()]
    assert got == [(None, 1), (1, 3), (2, 2), (3, 2), (7, 1), (12, 1)]


def test_price_stat_both_readings(spark, tables, scratch):
    d = Decimal
    assert rows(report.price_stat_job(spark, tables, scratch + "/r")) == [
        (1, d("10.00"), d("30.00"), d("20.00")),
        (2, d("40.00"), d("80.00"), d("60.08")),
    ]
    assert rows(report.price_stat_unrestricted_job(spark, tables, scratch + "/u")) == [
        (1, d("10.00"), d("30.00"), d("20.00")),
        (2, d("40.00"), d("80.00"), d("60.08")),
        (3, d("900.00"), d("1000.50"), d("950.25")),
        (4, d("20.00"), d("20.00"), d("20.00")),
        (5, d("99.99"), d("99.99"), d("99.99")),
    ]


def test_above_average_cities(spark, tables):
    assert rows(prices.above_average_cities_job(spark, tables)) == [(1,), (2,), (5,)]
    assert rows(prices.above_average_cities_unrestricted_job(spark, tables)) == [(1,), (2,), (3,), (5,)]
    assert rows(prices.eligible_city_count_job(spark, tables)) == [(3,)]


def test_ok_dem_both_readings(spark, tables):
    assert rows(report.ok_dem_rows(spark, tables)) == [
        ("Alpha", 3, 42.5, 1, 1, 0.33, 0.33),
        ("Beta", 2, 38.0, 0, 2, 0.0, 1.0),
    ]
    assert rows(report.ok_dem_rows(spark, tables, restrict=False)) == [
        ("Alpha", 3, 42.5, 1, 1, 0.33, 0.33),
        ("Beta", 2, 38.0, 0, 2, 0.0, 1.0),
        ("Delta", 2, 93.0, 1, 1, 0.5, 0.5),
        ("Gamma", 1, 9.0, 1, 0, 1.0, 0.0),
    ]


def test_extreme_cities(spark, tables):
    assert dict(rows(report.extreme_cities_job(spark, tables))) == {
        "min_age_avg": "Beta",
        "max_age_avg": "Alpha",
        "max_men_share": "Alpha",
        "max_women_share": "Beta",
    }
    assert dict(rows(report.extreme_cities_unrestricted_job(spark, tables))) == {
        "min_age_avg": "Gamma",
        "max_age_avg": "Delta",
        "max_men_share": "Gamma",
        "max_women_share": "Beta",
    }


def test_product_stat_both_readings(spark, tables):
    assert rows(report.product_stat_rows(spark, tables)) == [
        ("Alpha", "Bread", "Caviar", Decimal("870.00")),
        ("Beta", "Bread", None, Decimal("79.99")),
    ]
    assert rows(report.product_stat_rows(spark, tables, restrict=False)) == [
        ("Beta", "Bread", None, Decimal("79.99")),
        ("Delta", "Bread", "Bread", Decimal("0.00")),
        ("Gamma", "Bread", "Caviar", Decimal("990.50")),
    ]


def test_pipeline_from_text_exports(spark, text_tables, scratch):
    got = rows(city_price_report(spark, text_tables, scratch, fmt="text"))
    assert got == [
        ("Alpha", "Bread", "Caviar", Decimal("870.00")),
        ("Beta", "Bread", None, Decimal("79.99")),
    ]
    lines = spark.read.text(newest_version(spark, scratch + "/ok_dem")).collect()
    assert [r.value for r in lines] == [
        "city_name;user_cnt;age_avg;men_cnt;women_cnt;men_share;women_share",
        "Alpha;3;42.5;1;1;0.33;0.33",
        "Beta;2;38.0;0;2;0.0;1.0",
    ]


def test_user_ages(spark, tables):
    ages = {r.id: r.age for r in demography.user_ages_job(spark, tables).collect()}
    # Born 1990-03-01, 32 on 2023-03-01; born 1900-01-01 (no 32-bit overflow).
    assert ages[2] == 32 and ages[7] == 123 and ages[4] == 53 and ages[3] is None
    assert 9 not in ages and len(ages) == 9


def test_country_without_match_gives_no_users(spark, tables):
    assert demography.user_ages_job(spark, tables, country="Nowhere").count() == 0


def test_city_price_index(spark, tables):
    got = {r.city_id: (r.product_cnt, r.price_index) for r in prices.city_price_index_job(spark, tables).collect()}
    # Watchlist products 1 (mean 20) and 2 (mean 60.075) only.
    expected = {
        1: (2, (30 / 20 + 50.10 / 60.075) / 2),
        2: (2, (20 / 20 + 70.20 / 60.075) / 2),
        3: (2, (10 / 20 + 40.00 / 60.075) / 2),
        4: (1, 20 / 20),
        5: (1, 80 / 60.075),
    }
    assert got.keys() == expected.keys()
    for k, (n, v) in expected.items():
        assert got[k][0] == n and abs(got[k][1] - v) < 1e-12


def test_registration_months(spark, tables):
    # Every made-up profile was created at time 0: January 1970.
    assert rows(demography.registration_month_distribution_job(spark, tables)) == [(1970, 1, 10)]


def test_birth_months_over_text_export(spark, text_tables):
    got = [tuple(r) for r in external.birth_month_distribution_job(spark, text_tables, fmt="text").collect()]
    assert got == [(None, 1), (1, 3), (2, 2), (3, 2), (7, 1), (12, 1)]
    assert spark.catalog.currentDatabase() == "default"


def test_location_price_demography(spark, tables):
    got = {
        (r.city_ok_id, r.city_id): (r.city_name, r.user_cnt, r.age_avg, r.men_share, r.women_share, r.price_index)
        for r in report.location_price_demography_job(spark, tables).collect()
    }
    assert set(got) == {(101, 1), (102, 2), (103, 3), (104, 4)}
    name, users, age, men, women, index = got[(101, 1)]
    assert (name, users, age, men, women) == ("Alpha", 3, 42.5, 0.33, 0.33)
    assert abs(index - (30 / 20 + 50.10 / 60.075) / 2) < 1e-12
    assert got[(103, 3)][:5] == ("Gamma", 1, 9.0, 1.0, 0.0)


def test_login_regions(spark, tables):
    # Made-up profiles: nine users of the default country, all in region 1.
    assert rows(demography.login_region_distribution_job(spark, tables)) == [(1, 9)]


def test_prefix_length_is_a_parameter(spark, tables):
    corpus = spark.read.parquet(tables + "/corpus.parquet")
    got = rows(words.prefix_count(corpus, prefix_len=4))
    assert got == [("entr", 1), ("ever", 1), ("then", 1), ("theo", 1)]


def test_jobs_read_text_exports_directly(spark, tables, text_tables, scratch):
    """Every job reads a folder of delimited exports as it reads Parquet."""
    from marketlens import cli

    for job in ["prefix_count", "product_price_join", "price_stat", "ok_dem", "product_stat", "user_ages"]:
        from_text = cli.run(spark, job, text_tables, f"{scratch}/{job}-t").collect()
        from_parquet = cli.run(spark, job, tables, f"{scratch}/{job}-p").collect()
        assert sorted(map(tuple, from_text), key=str) == sorted(map(tuple, from_parquet), key=str), job


def test_missing_table_names_both_layouts(spark, scratch):
    from marketlens.plans.common import Tables

    with pytest.raises(FileNotFoundError, match="prices.parquet"):
        Tables(spark, scratch)["prices"]


def test_age_band_price_exposure(spark, tables):
    result = report.age_band_price_exposure_job(spark, tables).collect()
    got = {(r.age_band, r.index_band): r.user_cnt for r in result}
    # City indexes: Alpha 1.17, Beta 1.08, Gamma 0.58, Delta 1.0; ages as in test_user_ages.
    assert got == {
        (50, 1.1): 1, (30, 1.1): 1, (None, 1.1): 1,
        (50, 1.0): 1, (20, 1.0): 1,
        (0, 0.5): 1,
        (120, 1.0): 1, (60, 1.0): 1,
    }
