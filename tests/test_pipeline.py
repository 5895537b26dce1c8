"""The three-report job: stored reports, typed read-back and resuming."""

from __future__ import annotations

import os

from marketlens.plans import report
from marketlens.plans.report import ReportPaths, city_price_report
from marketlens.sources import newest_version
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def part_file(folder):
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) == 1
    return os.path.join(folder, parts[0])


def test_reports_hold_the_report_rows(spark, scratch):
    tables = data_dir("odd")
    got = city_price_report(spark, tables, scratch).collect()
    assert_same_rows(got, report.product_stat_rows(spark, tables).collect(), "product_stat")
    paths = ReportPaths.under(scratch)
    stored = report.read_report(spark, newest_version(spark, paths.price_stat), report.PRICE_STAT_SCHEMA).collect()
    assert_same_rows(stored, report.price_stat_job(spark, tables, scratch + "/x").collect(), "price_stat")
    ok = report.read_report(spark, newest_version(spark, paths.ok_dem), report.OK_DEM_SCHEMA).collect()
    assert_same_rows(ok, report.ok_dem_rows(spark, tables).collect(), "ok_dem")
    keys = [(-r.user_cnt, r.city_name or "") for r in ok]
    assert keys == sorted(keys)
    with open(part_file(newest_version(spark, paths.ok_dem)), encoding="utf-8") as f:
        assert f.readline().strip() == ";".join(report.OK_DEM_SCHEMA.fieldNames())


def test_restart_skips_finished_steps(spark, scratch):
    tables = data_dir("sf0.001")
    first = city_price_report(spark, tables, scratch).collect()
    paths = ReportPaths.under(scratch)
    steps = (paths.partials, paths.price_stat, paths.ok_dem, paths.product_stat)
    before = [newest_version(spark, p) for p in steps]
    assert_same_rows(city_price_report(spark, tables, scratch).collect(), first, "again")
    assert before == [newest_version(spark, p) for p in steps]


def test_other_parameters_give_other_reports(spark, scratch):
    tables = data_dir("sf0.001")
    city_price_report(spark, tables, scratch)
    paths = ReportPaths.under(scratch)
    kept = newest_version(spark, paths.price_stat)
    assert city_price_report(spark, tables, scratch, country="Nowhere").count() == 0
    assert newest_version(spark, paths.price_stat) == kept
    for restrict, folder in ((False, tables), (True, data_dir("odd"))):
        got = city_price_report(spark, folder, scratch, restrict=restrict).collect()
        assert_same_rows(got, report.product_stat_rows(spark, folder, restrict).collect(), folder)


def test_country_and_date_are_parameters(spark, scratch):
    tables = data_dir("sf0.01")
    name = spark.read.parquet(f"{tables}/countries.parquet").where("name <> 'Россия'").orderBy("name").first().name
    rows = report.ok_dem_rows(spark, tables, False, name, "2020-01-01").collect()
    got = report.ok_dem_unrestricted_job(spark, tables, scratch + "/dem", country=name, as_of="2020-01-01").collect()
    assert_same_rows(got, rows, name)


def test_empty_text_survives_storing(spark, scratch):
    rows = [("", "x", None, None), (None, "", " a ", None), ("b", None, "", None)]
    report.write_report(spark.createDataFrame(rows, report.PRODUCT_STAT_SCHEMA), scratch + "/r")
    stored = report.read_report(spark, scratch + "/r", report.PRODUCT_STAT_SCHEMA).collect()
    assert sorted(map(str, map(tuple, stored))) == sorted(map(str, rows))


def test_unrestricted_job(spark, scratch):
    tables = data_dir("odd")
    got = report.city_price_report_unrestricted_job(spark, tables, scratch).collect()
    assert_same_rows(got, report.product_stat_rows(spark, tables, restrict=False).collect(), "unrestricted")


def test_tables_given_as_paths(spark, scratch):
    folder = data_dir("odd")
    names = ["prices", "watchlist", "demography", "countries", "cities", "city_map", "products"]
    paths = {n: f"{folder}/{n}.parquet" for n in names}
    got = city_price_report(spark, paths, scratch).collect()
    assert_same_rows(got, report.product_stat_rows(spark, folder).collect(), "paths")


def test_resume_after_a_stop_midway(spark, scratch):
    import shutil

    tables = data_dir("odd")
    full = os.path.join(scratch, "full")
    expected = city_price_report(spark, tables, full).collect()
    # A run that stopped after its first report: copy only the stored
    # survey aggregate and price_stat into a fresh output folder.
    resumed = os.path.join(scratch, "resumed")
    done, fresh = ReportPaths.under(full), ReportPaths.under(resumed)
    shutil.copytree(done.partials, fresh.partials)
    shutil.copytree(done.price_stat, fresh.price_stat)
    # The next step had begun to write when it stopped.
    os.makedirs(os.path.join(fresh.ok_dem, "result-1", "_temporary"))
    kept = newest_version(spark, fresh.price_stat)
    got = city_price_report(spark, tables, resumed).collect()
    assert_same_rows(got, expected, "resumed")
    assert newest_version(spark, fresh.price_stat) == kept
    assert os.path.exists(os.path.join(newest_version(spark, fresh.ok_dem), "_SUCCESS"))
