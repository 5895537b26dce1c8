"""Dishes ordered together: the right pairs, and tasks that stay small."""

from __future__ import annotations

import collections
import itertools

from pyspark.sql import functions as F

from marketlens.operators import joins
from marketlens.operators.joins import split_keys
from marketlens.plans import customers


def brute(lines, min_orders):
    orders = collections.defaultdict(set)
    for order, dish in lines:
        if dish is not None:
            orders[order].add(dish)
    held = collections.Counter(d for dishes in orders.values() for d in dishes)
    pairs = collections.Counter(p for dishes in orders.values() for p in itertools.combinations(sorted(dishes), 2))
    return {(a, b): (n, round(n * len(orders) / (held[a] * held[b]), 9)) for (a, b), n in pairs.items() if n >= min_orders}


def test_stored_rows_are_spread_by_their_number(spark, monkeypatch):
    # 400 small orders, one with every dish, lines that come twice and lines without a dish.
    lines = [(o, (o * k) % 41) for o in range(1, 401) for k in (1, 2, 3)] + [(0, d) for d in range(60)]
    lines += lines[:200] + [(1, None), (999, None)]
    stored = []

    def kept(df):
        stored.append(customers_cut(df))
        return stored[-1]

    customers_cut = customers.cut_lineage
    monkeypatch.setattr(customers, "ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(customers, "PAIRS_PER_TASK", 900, raising=False)
    monkeypatch.setattr(customers, "cut_lineage", kept)
    frame = spark.createDataFrame(lines, "l_orderkey long, l_partkey long")
    got = customers.dishes_ordered_together(frame, 2).collect()
    assert {(r.dish_a, r.dish_b): (r.order_cnt, round(r.lift, 9)) for r in got} == brute(lines, 2)
    assert len(got) == len(brute(lines, 2))
    largest = max(r["count"] for r in stored[0].groupBy(F.spark_partition_id()).count().collect())
    assert largest < 250


def test_many_light_keys_are_not_counted_one_by_one(spark):
    many = spark.range(50_000).withColumnRenamed("id", "k")
    assert split_keys(many, many, "k", 1_000) is None
    heavy = many.union(spark.range(100).select(F.lit(7).cast("long")))
    assert [r.k for r in split_keys(heavy, heavy, "k", 1_000).collect()] == [7]


def joined_and_stored(spark, monkeypatch, lines, min_orders):
    """The pairs found, how many frames were stored and whether the join counted its keys."""
    stored, counted = [], []
    cut, split = customers.cut_lineage, joins.split_keys
    monkeypatch.setattr(customers, "cut_lineage", lambda df: stored.append(df) or cut(df))
    monkeypatch.setattr(joins, "split_keys", lambda *args: counted.append(args) or split(*args))
    frame = spark.createDataFrame(lines, "l_orderkey long, l_partkey long")
    got = {(r.dish_a, r.dish_b): (r.order_cnt, round(r.lift, 9)) for r in customers.dishes_ordered_together(frame, min_orders).collect()}
    return got, len(stored), bool(counted)


def test_rows_are_not_searched_for_few_rare_dishes(spark, monkeypatch):
    # Orders of three dishes; one dish is rare, some lines come twice or have no dish.
    lines = [(o, (o * k) % 41) for o in range(1, 401) for k in (1, 2, 3)] + [(1, 99), (1, 1), (1, 1), (500, None)]
    got, stored, counted = joined_and_stored(spark, monkeypatch, lines, 2)
    assert got == brute(lines, 2)
    assert (stored, counted) == (2, False)


def test_rare_dishes_of_a_large_order_are_left_out(spark, monkeypatch):
    lines = [(o, d) for o in range(1, 41) for d in (1, 2, 3)] + [(0, d) for d in range(100)]
    got, stored, _ = joined_and_stored(spark, monkeypatch, lines, 2)
    assert got == brute(lines, 2)
    assert stored == 3


def test_lines_without_an_order_count_as_one_order_without_pairs(spark):
    lines = [(o, d) for o in (1, 2) for d in (1, 2)] + [(None, 1), (None, 2), (None, 1)]
    got = customers.dishes_ordered_together(spark.createDataFrame(lines, "l_orderkey long, l_partkey long")).collect()
    assert [(r.dish_a, r.dish_b, r.order_cnt, round(r.lift, 9)) for r in got] == [(1, 2, 2, round(2 * 3 / 9, 9))]


def test_no_lines_make_no_pairs(spark):
    assert customers.dishes_ordered_together(spark.createDataFrame([], "l_orderkey long, l_partkey long")).count() == 0
