"""The command-line runner."""

from __future__ import annotations

import importlib

from marketlens import cli
from marketlens.sources import newest_version
from tests.conftest import data_dir


def test_every_job_is_listed(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in cli.JOBS:
        assert name in out


def test_run_stores_result(spark, scratch):
    tables = data_dir("sf0.001")
    df = cli.run(spark, "price_stat", tables, scratch + "/report")
    df.write.parquet(scratch + "/result")
    assert spark.read.parquet(scratch + "/result").count() == df.count() > 0
    assert spark.read.text(newest_version(spark, scratch + "/report")).count() == df.count() + 1


def test_jobs_take_tables_folder_first():
    import inspect

    for name, fn in cli.JOBS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "tables_dir"], name
    importlib.import_module("marketlens.cli")


def test_explain_prints_plan(spark, scratch, capsys):
    assert cli.main(["word_count", "--tables", data_dir("sf0.001"), "--explain"]) == 0
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "HashAggregate" in out


def test_main_stores_result_and_refuses_to_overwrite(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    args = ["prefix_top", "--tables", data_dir("sf0.001"), "--out", scratch + "/top"]
    assert cli.main(args) == 0
    stored = spark.read.parquet(scratch + "/top")
    assert stored.columns == ["rank", "prefix", "cnt"] and stored.count() == 10
    with pytest.raises(AnalysisException):
        cli.main(args)


def test_parameters_of_a_job(spark, scratch):
    import pytest

    args = ["prefix_top", "--tables", data_dir("sf0.001"), "--set", "k=3", "--out", scratch + "/top"]
    assert cli.main(args) == 0
    assert spark.read.parquet(scratch + "/top").count() == 3
    args = ["ok_dem", "--tables", data_dir("odd"), "--job-out", scratch + "/dem", "--out", scratch + "/rows"]
    assert cli.main([*args, "--set", "country=Nowhere", "--set", "as_of=2020-01-01"]) == 0
    assert spark.read.parquet(scratch + "/rows").count() == 0
    with pytest.raises(ValueError, match="no parameter"):
        cli.run(spark, "word_count", data_dir("odd"), settings={"country": "x"})


def test_stream_from_the_command_line(spark, scratch):
    spark.read.parquet(data_dir("odd") + "/corpus.parquet").write.parquet(scratch + "/in/corpus")
    args = ["prefix_count_stream", "--tables", scratch + "/in", "--job-out", scratch + "/job"]
    assert cli.main([*args, "--out", scratch + "/rows"]) == 0
    assert spark.read.parquet(scratch + "/rows").count() > 0
