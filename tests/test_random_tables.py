"""Jobs against their DuckDB SQL on randomly generated small tables.

The value domains are tiny on purpose, so ties, repeated rows, NULLs,
unknown ids and rounding edges occur in every dataset. All rows are made up
for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from marketlens import cli
from marketlens.plans import oracles
from marketlens.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, duck

SQL = oracles.oracle_queries()
PRICE_TEXTS = [
    "10,00", "10.00", " 20,5 ", "20,50", "n/a", "", None, "30", "1 000,00", "10.005", "9,995", "-", "0",
]
NAMES = ["Alpha", "Beta", "Beta", "Gamma ", None, "Delta", "Йошкар-Ола"]


def dataset(seed: int) -> dict[str, list[tuple]]:
    r = random.Random(seed)
    cities = [(r.choice(NAMES), r.randint(1, 6)) for _ in range(8)]
    city_map = [(r.randint(100, 108), r.randint(1, 7)) for _ in range(10)]
    products = [(r.choice(["Bread", "Milk", None, "Salt", "Tea"]), r.randint(1, 6)) for _ in range(8)]
    watchlist = [(r.randint(1, 7),) for _ in range(4)]
    def pick(hi):
        return None if r.random() < 0.08 else r.randint(1, hi)

    prices = [(pick(7), pick(7), r.choice(PRICE_TEXTS)) for _ in range(150)]
    prices += prices[:10]
    history = [(i, 19_000, r.choice([None, 0, 18_630, 18_650, 18_670, 18_700]), pick(4), pick(7), r.choice(PRICE_TEXTS)) for i in range(150)]
    day = dt.datetime(2022, 5, 1, 23, 30)
    orders = [(i, pick(9), "O", 1.0, r.choice([day, None]), "1") for i in range(20)]
    lineitem = [(r.randint(0, 25), pick(9), pick(9), 1, r.choice([2.0, None]), 3.5, 0.0, 0.0, "N", "O", day) for _ in range(60)]
    countries = [(1, "Россия"), (2, "Россия"), (3, "other"), (4, None), (1, "Россия")]
    demography = []
    for i in range(200):
        demography.append(
            (
                r.choice([i, i, None, 7]),
                r.choice([0, 1_200_000_000_000, None]),
                r.choice([None, 0, -25567, -1, 7364, 19500, r.randint(-20000, 20000)]),
                r.choice([0, 1, 2, None]),
                r.choice([1, 2, 3, None, 9]),
                r.choice([100, 101, 102, 103, 104, 105, 109, None]),
                r.choice([1, 2, None]),
            )
        )
    demography += demography[:5]
    shop_product = [
        (r.choice(["1", "01", " 2", "3a", "", "4", "777"]), r.choice(["a", "b;c", None, 'q"']))
        for _ in range(30)
    ]
    shop_price = [(r.choice(["1", "2", "777", "5", "x"]), r.choice(PRICE_TEXTS)) for _ in range(40)]
    lines = ["The cat's hat", "naïve CAFÉ", "", "a bb ccc dddd", "\u212aelvin K"]
    corpus = [(r.choice(lines),) for _ in range(20)]
    return {
        "cities": cities,
        "city_map": city_map,
        "products": products,
        "watchlist": watchlist,
        "prices": prices,
        "price_history": history + history[:10],
        "customer": [(i, "x", 1, 0.0, None) for i in range(1, 7)],
        "supplier": [(i, "x", 1, 0.0) for i in range(1, 7)],
        "part": [(i, "x", "b", "t", 1, 0.0) for i in range(1, 7)],
        "orders": orders,
        "lineitem": lineitem + lineitem[:3],
        "events": [(i, r.choice([day, None]), pick(5), "view", 1.0, None) for i in range(30)],
        "countries": countries,
        "demography": demography,
        "shop_product": shop_product,
        "shop_price": shop_price,
        "corpus": corpus,
    }


@pytest.fixture(scope="module", params=[1, 2, 3])
def random_tables(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp(f"random{request.param}"))
    for name, rows in dataset(request.param).items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(set(SQL) & set(cli.JOBS)))
def test_job_matches_sql_on_random_tables(spark, random_tables, scratch, name):
    got = cli.run(spark, name, random_tables, os.path.join(scratch, "out")).collect()
    expected = duck(random_tables).execute(SQL[name]).fetchall()
    assert_same_rows(got, expected, name)
