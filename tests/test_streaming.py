"""Streaming counts equal the batch counts across batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketlens.plans.oracles import oracle_queries
from marketlens.plans.prices import price_stat, typed_prices
from marketlens.plans.words import prefix_count
from marketlens.plans.demography import birth_month_distribution
from marketlens.sources.tables import load
from marketlens.streaming import (
    birth_month_stream,
    closed_month_prices_stream,
    delivery_times_stream,
    prefix_count_stream,
    price_stat_stream,
)
from marketlens.streaming.running import latest
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck


def deliver(df, source):
    df.repartition(3).write.mode("append").parquet(source)


def run_twice(spark, scratch, table, run):
    rows = load(spark, data_dir("odd"), table)
    halves = rows.randomSplit([1.0, 1.0], seed=5)
    source, out, ckpt = (os.path.join(scratch, p) for p in ("src", "table", "ckpt"))
    deliver(halves[0], source)
    first = run(source, out, ckpt).collect()
    deliver(halves[1], source)
    again = run(source, out, ckpt).collect()
    idle = run(source, out, ckpt).collect()
    return rows, first, again, idle


def test_prefix_count_stream(spark, scratch):
    rows, first, final, idle = run_twice(spark, scratch, "corpus", lambda s, o, c: prefix_count_stream(spark, s, o, c))
    batch = prefix_count(rows).collect()
    assert sum(r.cnt for r in first) < sum(r.cnt for r in batch)
    assert_same_rows(final, batch, "prefix_count_stream")
    assert_same_rows(idle, batch, "prefix_count_stream after an idle restart")


def test_birth_month_stream(spark, scratch):
    rows, _, final, _ = run_twice(spark, scratch, "demography", lambda s, o, c: birth_month_stream(spark, s, o, c))
    assert_same_rows(final, birth_month_distribution(rows).collect(), "birth_month_stream")


def test_price_stat_stream(spark, scratch):
    watchlist = load(spark, data_dir("odd"), "watchlist")
    rows, _, final, _ = run_twice(
        spark, scratch, "prices", lambda s, o, c: price_stat_stream(spark, s, watchlist, o, c)
    )
    assert_same_rows(final, price_stat(typed_prices(rows), watchlist).collect(), "price_stat_stream")


def test_long_running_query_picks_up_new_files(spark, scratch):
    from marketlens.streaming import prefix_count_aggregate, start_to_table

    rows = load(spark, data_dir("odd"), "corpus")
    halves = rows.randomSplit([1.0, 1.0], seed=9)
    source, out, ckpt = (os.path.join(scratch, p) for p in ("src", "table", "ckpt"))
    deliver(halves[0], source)
    query = start_to_table(prefix_count_aggregate(spark, source, 2), out, ckpt, "1 second")
    try:
        query.processAllAvailable()
        deliver(halves[1], source)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(latest(spark, out).collect(), prefix_count(rows).collect(), "long-running")


def test_streams_over_text_exports(spark, scratch):
    from tests.golden import TEXT_TABLES

    source = os.path.join(scratch, "src")
    os.makedirs(source)
    # The made-up survey rows in two text files, the second arriving later.
    lines = TEXT_TABLES["prices"].splitlines(keepends=True)
    with open(os.path.join(source, "part-0.txt"), "w") as f:
        f.writelines(lines[:7])
    watchlist = spark.createDataFrame([(1,), (2,), (2,), (9,)], "product_id int")
    out, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    price_stat_stream(spark, source, watchlist, out, ckpt, fmt="text")
    with open(os.path.join(source, "part-1.txt"), "w") as f:
        f.writelines(lines[7:])
    got = sorted(tuple(r) for r in price_stat_stream(spark, source, watchlist, out, ckpt, fmt="text").collect())
    from decimal import Decimal as D

    assert got == [(1, D("10.00"), D("30.00"), D("20.00")), (2, D("40.00"), D("80.00"), D("60.08"))]


def test_one_batch_takes_all_files_and_results_stay_readable(spark, scratch):
    source, out, ckpt = (os.path.join(scratch, p) for p in ("src", "table", "ckpt"))
    rows = load(spark, data_dir("odd"), "corpus")
    rows.repartition(20).write.parquet(source)
    prefix_count_stream(spark, source, out, ckpt)
    assert len([name for name in os.listdir(out) if name != "complete"]) == 1
    # A result that is being written isn't listed yet; readers get the one before.
    os.makedirs(os.path.join(out, "result-" + "9" * 19))
    assert_same_rows(latest(spark, out).collect(), prefix_count(rows).collect(), "latest")


def test_latest_prices_stream(spark, scratch):
    from marketlens.streaming import latest_prices_stream

    _, _, final, _ = run_twice(spark, scratch, "price_history", lambda s, o, c: latest_prices_stream(spark, s, o, c))
    expected = duck(data_dir("odd")).execute(oracle_queries()["latest_prices_stream"]).fetchall()
    assert_same_rows(final, expected, "latest_prices_stream")


def in_deliveries(rows, day, source, cuts, run):
    """Runs after each delivery of ``rows`` in order of ``day``, cut at these shares of the time; yields the results."""
    low, high = rows.agg(F.min(day).cast("double"), F.max(day).cast("double")).first()
    edges = [low - 1, *(low + (high - low) * cut for cut in cuts), high]
    for start, end in zip(edges, edges[1:]):
        deliver(rows.where((F.col(day) > start) & (F.col(day) <= end)), source)
        yield run().collect()


def test_closed_months_are_published_once(spark, scratch):
    rows = load(spark, data_dir("odd"), "price_history").where("product_id % 9 = 0")
    places = [os.path.join(scratch, p) for p in ("src", "table", "late", "ckpt")]
    results = list(in_deliveries(rows, "export_date", places[0], [0.2, 0.55, 0.9], lambda: closed_month_prices_stream(spark, *places)))
    assert len(results[0]) < len(results[1]) < len(results[3])
    for before, after in zip(results, results[1:]):
        assert set(before) <= set(after)
    con = duck(data_dir("odd"))
    con.execute("CREATE TEMP TABLE kept AS SELECT * FROM price_history WHERE product_id % 9 = 0")
    con.execute("CREATE OR REPLACE VIEW price_history AS SELECT * FROM kept")
    assert_same_rows(results[-1], con.execute(oracle_queries()["closed_month_prices_stream"]).fetchall(), "closed months")
    late = spark.read.parquet(places[2])
    assert late.columns == rows.columns
    month_end = F.unix_date(F.last_day(F.date_from_unix_date("obs_date")))
    assert late.count() > 0 and late.where(F.col("export_date") <= month_end + 60).isEmpty()


def test_delivery_times_whichever_stream_is_ahead(spark, scratch):
    orders, dishes = (load(spark, data_dir("odd"), name) for name in ("orders", "lineitem"))
    expected = duck(data_dir("odd")).execute(oracle_queries()["delivery_times_stream"]).fetchall()
    early = {name: F.coalesce(F.col(day) < F.lit("1995-01-01").cast("timestamp_ntz"), F.lit(True)) for name, day in (("orders", "o_orderdate"), ("lineitem", "l_shipdate"))}
    halves = {"orders": (orders.where(early["orders"]), orders.where(~early["orders"])), "lineitem": (dishes.where(early["lineitem"]), dishes.where(~early["lineitem"]))}
    for first in ("orders", "lineitem"):
        base = os.path.join(scratch, first)
        sources = {name: f"{base}/{name}" for name in halves}
        for name in halves:
            deliver(halves[name][0].limit(0), sources[name])
        order = [first, *(n for n in halves if n != first)]
        for name, half in ((order[0], 0), (order[0], 1), (order[1], 0), (order[1], 1)):
            deliver(halves[name][half], sources[name])
            found = delivery_times_stream(spark, sources["orders"], sources["lineitem"], f"{base}/table", f"{base}/ckpt")
        assert_same_rows(found.collect(), expected, f"{first} ahead")


def test_a_run_keeps_its_last_results_only(spark, scratch, monkeypatch):
    from marketlens.streaming import prefix_count_aggregate, running

    source, out, ckpt = (os.path.join(scratch, p) for p in ("src", "table", "ckpt"))
    rows = load(spark, data_dir("odd"), "corpus").limit(600)
    rows.repartition(5).write.parquet(source)
    query = running._writer(prefix_count_aggregate(spark, source, 1), out, ckpt, keep=2).trigger(availableNow=True).start()
    query.awaitTermination()
    assert len([name for name in os.listdir(out) if name != "complete"]) == 2
    assert_same_rows(latest(spark, out).collect(), prefix_count(rows).collect(), "the last of five")
