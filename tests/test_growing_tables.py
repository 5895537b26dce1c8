"""Tables that only grow: what a second load adds, and that it rewrites nothing. All rows are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketlens.plans import activity, report, vault
from marketlens.plans.common import Tables
from marketlens.sources import newest_version
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def files(folder):
    """Data files under ``folder`` with their size and time."""
    found = (os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet"))
    return {path: (os.path.getsize(path), os.path.getmtime(path)) for path in found}


def test_vault_adds_only_what_is_new(spark, scratch):
    t = Tables(spark, data_dir("odd"))
    names = ("customer", "supplier", "part", "orders", "lineitem")
    part = {n: t[n].where(F.crc32(F.col(t[n].columns[0]).cast("string")) % 2 == 0) for n in names}
    vault.load_vault(part, scratch + "/two")
    first = files(scratch + "/two")
    vault.load_vault(t, scratch + "/two")
    vault.load_vault(t, scratch + "/one")
    assert first.items() <= files(scratch + "/two").items()
    counts = vault.vault_counts(spark, scratch + "/one").collect()
    assert_same_rows(vault.vault_counts(spark, scratch + "/two").collect(), counts, "two deliveries")
    vault.load_vault(t, scratch + "/one")
    assert_same_rows(vault.vault_counts(spark, scratch + "/one").collect(), counts, "the same again")

    # A customer moves: one more set of attributes, and no other row.
    moved = t["customer"].limit(1).withColumn("c_mktsegment", F.lit("elsewhere"))
    vault.load_vault({n: t[n].limit(0) for n in names} | {"customer": moved}, scratch + "/one")
    after = {r.table_name: r.row_cnt for r in vault.vault_counts(spark, scratch + "/one").collect()}
    assert after == {r.table_name: r.row_cnt + (r.table_name == "sat_customer") for r in counts}


def test_vault_keys_have_their_hubs(spark, scratch):
    vault.load_vault(Tables(spark, data_dir("odd")), scratch)
    stored = {name: spark.read.parquet(f"{scratch}/{name}") for name in vault.TABLES}
    for rows in stored.values():
        assert rows.where("load_time IS NULL OR record_source IS NULL").isEmpty()
    for name, (key, _) in vault.HUBS.items():
        for table, rows in stored.items():
            if key in rows.columns:
                assert rows.join(stored[f"hub_{name}"], key, "left_anti").isEmpty(), (name, table)
    for link, (_, columns) in vault.LINKS.items():
        if link in vault.SATELLITES:
            assert stored[f"sat_{link}"].join(stored[f"link_{link}"], list(columns), "left_anti").isEmpty()


def test_a_report_runs_again_into_its_folder(spark, scratch):
    for job, schema in ((report.price_stat_job, report.PRICE_STAT_SCHEMA), (report.ok_dem_job, report.OK_DEM_SCHEMA), (report.product_stat_job, report.PRODUCT_STAT_SCHEMA)):
        out = f"{scratch}/{job.__name__}"
        first = job(spark, data_dir("odd"), out).collect()
        second = job(spark, data_dir("sf0.01"), out).collect()
        assert first != second
        stored = report.read_report(spark, newest_version(spark, out), schema).collect()
        assert_same_rows(stored, second, job.__name__)


def test_active_users_are_near_the_exact_number(spark, scratch):
    events = Tables(spark, data_dir("sf0.1"))["events"]
    found = activity.active_users_job(spark, data_dir("sf0.1"), scratch).orderBy("day").collect()
    seen = {(r.day, r.user_id) for r in events.select(F.col("ts").cast("date").alias("day"), "user_id").dropna().distinct().collect()}
    assert [r.day for r in found][:: len(found) - 1] == [min(seen)[0], max(d for d, _ in seen)]
    for row in found:
        for days, estimate in ((1, row.day_users), (7, row.week_users), (30, row.month_users)):
            exact = len({u for d, u in seen if 0 <= (row.day - d).days < days})
            assert abs(estimate - exact) <= 0.05 * exact
    first, last = str(found[1].day), str(found[-2].day)
    exact = len({u for d, u in seen if first <= str(d) <= last})
    assert abs(activity.users_between(spark, scratch + "/days", first, last) - exact) <= 0.05 * exact


def test_summaries_take_late_events_and_repeats(spark, scratch):
    rows = [(f"2024-01-0{d}", u) for d in (1, 2, 5) for u in range(10 * d)] + [(None, 1), ("2024-01-09", None)]
    events = spark.createDataFrame(rows, "day string, user_id long").select(F.col("day").cast("timestamp_ntz").alias("ts"), "user_id")
    activity.add_days(events, scratch + "/days")
    before = files(scratch + "/days")
    activity.add_days(events, scratch + "/days")
    assert spark.read.parquet(scratch + "/days").count() == 3
    late = spark.range(50, 60).select(F.lit("2024-01-01").cast("timestamp_ntz").alias("ts"), F.col("id").alias("user_id"))
    activity.add_days(late, scratch + "/days")
    assert before.items() <= files(scratch + "/days").items()
    found = activity.active_users(spark.read.parquet(scratch + "/days")).orderBy("day").collect()
    assert [tuple(r)[1:] for r in found] == [(20, 20, 20), (20, 30, 30), (0, 30, 30), (0, 30, 30), (50, 60, 60)]
