"""Every job on empty tables: no failure, and the results that must exist
even then (a count of 0, four criteria without a city)."""

from __future__ import annotations

import os

import pytest

from marketlens import cli
from marketlens.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", sorted(cli.JOBS))
def test_job_runs_on_empty_tables(spark, empty_tables, scratch, job):
    rows = cli.run(spark, job, empty_tables, os.path.join(scratch, "out")).collect()
    if job == "eligible_city_count":
        assert [tuple(r) for r in rows] == [(0,)]
    elif job.startswith("extreme_cities"):
        assert sorted(tuple(r) for r in rows) == sorted(
            [(c, None) for c in ("min_age_avg", "max_age_avg", "max_men_share", "max_women_share")]
        )
    elif job == "food_delivery_data_vault":
        assert [r.row_cnt for r in rows] == [0] * 11
    else:
        assert rows == []
