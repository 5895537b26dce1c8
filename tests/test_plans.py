"""Physical plan checks: no Python evaluation, no cartesian products, and
column pruning and filters reaching the Parquet scan."""

from __future__ import annotations

import pytest

from marketlens import cli
from marketlens.plans import demography, report
from tests.conftest import data_dir

JOBS = dict(cli.JOBS, product_stat_rows=report.product_stat_rows, ok_dem_rows=report.ok_dem_rows)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_cartesian(spark, scratch, name):
    tables = data_dir("sf0.001")
    df = cli.run(spark, name, tables, scratch + "/out") if name in cli.JOBS else JOBS[name](spark, tables)
    text = plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scans_are_pruned(spark):
    text = plan(demography.location_demography_job(spark, data_dir("sf0.001")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "demography" in line]
    assert scan
    assert "create_date" not in scan[0] and "login_region" not in scan[0]
    countries = [line for line in text.splitlines() if "FileScan parquet" in line and "countries" in line]
    assert "PushedFilters: [IsNotNull(name), EqualTo(name," in countries[0]


PROFILE_COLUMNS = {
    "registration_month_distribution": {"create_date"},
    "distinct_users_approx": {"id", "id_country"},
    "unmapped_locations": {"id_location"},
    "age_distribution": {"birth_date", "id_country"},
    "gender_share_by_country": {"gender", "id_country"},
    "login_region_distribution": {"id_country", "login_region"},
    "location_demography": {"birth_date", "gender", "id_country", "id_location"},
}


@pytest.mark.parametrize("name", sorted(PROFILE_COLUMNS))
def test_profile_scan_reads_only_needed_columns(spark, name):
    import re

    text = plan(cli.JOBS[name](spark, data_dir("sf0.001")))
    schemas = re.findall(r"Location: [^\n]*demography\.parquet\][^\n]*ReadSchema: struct<([^>]*)>", text)
    assert schemas
    for schema in schemas:
        cols = {part.split(":")[0] for part in schema.split(",")}
        assert cols == PROFILE_COLUMNS[name]
