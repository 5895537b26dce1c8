"""Approximate aggregates against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marketlens.plans import demography, prices
from marketlens.sources.tables import load
from tests.conftest import data_dir


def test_distinct_users_within_five_percent(spark):
    for folder in ("sf0.01", "odd"):
        tables = data_dir(folder)
        got = {r.id_country: r.users for r in demography.distinct_users_approx_job(spark, tables).collect()}
        exact = {
            r.id_country: r.n
            for r in load(spark, tables, "demography")
            .groupBy("id_country")
            .agg(F.count_distinct("id").alias("n"))
            .collect()
        }
        assert got.keys() == exact.keys()
        for k, n in exact.items():
            assert abs(got[k] - n) <= 0.05 * n, (folder, k, got[k], n)


def test_median_rank_within_one_percent(spark):
    tables = data_dir("sf0.01")
    got = {r.product_id: r.median_price for r in prices.price_median_approx_job(spark, tables).collect()}
    values: dict[int, list] = {}
    for r in prices.typed_prices(load(spark, tables, "prices")).collect():
        if r.product_id is not None and r.price is not None:
            values.setdefault(r.product_id, []).append(r.price)
    assert got.keys() == values.keys()
    for pid, vs in values.items():
        vs.sort()
        n = len(vs)
        positions = [i + 1 for i, v in enumerate(vs) if v == got[pid]]
        lo, hi = math.floor(0.5 * n - 0.01 * n), math.ceil(0.5 * n + 0.01 * n)
        assert positions and any(lo <= p <= hi for p in positions), (pid, n, positions)


def test_city_price_index_against_brute_force(spark):
    from collections import defaultdict

    tables = data_dir("odd")
    got = {r.city_id: (r.product_cnt, r.price_index) for r in prices.city_price_index_job(spark, tables).collect()}
    watch = {r.product_id for r in load(spark, tables, "watchlist").collect() if r.product_id is not None}
    sums = defaultdict(lambda: [0, 0])
    for r in prices.typed_prices(load(spark, tables, "prices")).collect():
        if r.city_id is not None and r.product_id in watch and r.price is not None:
            sums[(r.city_id, r.product_id)][0] += r.price
            sums[(r.city_id, r.product_id)][1] += 1
    prod = defaultdict(lambda: [0, 0])
    for (c, p), (s, n) in sums.items():
        prod[p][0] += s
        prod[p][1] += n
    ratios = defaultdict(list)
    for (c, p), (s, n) in sums.items():
        pm = float(prod[p][0]) / prod[p][1]
        if pm > 0:
            ratios[c].append((float(s) / n) / pm)
    assert got.keys() == ratios.keys()
    for c, rs in ratios.items():
        assert got[c][0] == len(rs) and math.isclose(got[c][1], sum(rs) / len(rs), rel_tol=1e-9)


def test_location_price_demography_against_parts(spark):
    from marketlens.plans import report
    from tests.helpers import assert_same_rows, duck

    tables = data_dir("odd")
    got = report.location_price_demography_job(spark, tables).collect()
    index = {r.city_id: r.price_index for r in prices.city_price_index_job(spark, tables).collect()}
    for r in got:
        assert r.price_index == index.get(r.city_id)
    sql = """
    WITH users AS (SELECT * FROM demography
                   WHERE id_country IN (SELECT country_id FROM countries WHERE name = 'Россия')),
    pairs AS (SELECT DISTINCT m.city_ok_id, c.city_id, c.city_name
              FROM city_map AS m JOIN cities AS c ON m.city_rs_id = c.city_id)
    SELECT p.city_ok_id, p.city_id, p.city_name, count(*) AS user_cnt
    FROM users AS u JOIN pairs AS p ON u.id_location = p.city_ok_id
    GROUP BY 1, 2, 3
    """
    expected = duck(tables).execute(sql).fetchall()
    assert_same_rows([(r.city_ok_id, r.city_id, r.city_name, r.user_cnt) for r in got], expected, "locations")


def test_age_band_price_exposure_against_parts(spark):
    from collections import Counter

    from marketlens.plans import report
    from tests.helpers import duck

    tables = data_dir("odd")
    index = {r.city_id: r.price_index for r in prices.city_price_index_job(spark, tables).collect()}
    sql = """
    WITH users AS (SELECT * FROM demography
                   WHERE id_country IN (SELECT country_id FROM countries WHERE name = 'Россия')),
    aged AS (SELECT id_location,
                    CAST((4 * (19417 - CAST(birth_date AS BIGINT))
                          - (((4 * (19417 - CAST(birth_date AS BIGINT))) % 1461 + 1461) % 1461)) // 1461 AS INTEGER) AS age
             FROM users),
    pairs AS (SELECT DISTINCT m.city_ok_id, c.city_id FROM city_map AS m JOIN cities AS c ON m.city_rs_id = c.city_id)
    SELECT p.city_id, a.age - ((a.age % 10) + 10) % 10 AS age_band, count(*) AS n
    FROM aged AS a JOIN pairs AS p ON a.id_location = p.city_ok_id
    GROUP BY 1, 2
    """
    expected = Counter()
    for city_id, age_band, n in duck(tables).execute(sql).fetchall():
        band = None if index.get(city_id) is None else math.floor(index[city_id] * 10) / 10
        expected[(age_band, band)] += n
    result = report.age_band_price_exposure_job(spark, tables).collect()
    got = {(r.age_band, r.index_band): r.user_cnt for r in result}
    assert got == dict(expected)
