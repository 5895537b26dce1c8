"""Readers, writers and external tables."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources import (
    add_version,
    external_table,
    newest_version,
    read_delimited,
    read_key_value,
    read_report,
    write_lines,
    write_report,
    write_table,
)
from marketlens.sources.tables import SCHEMAS, load
from tests.conftest import data_dir

NAMES = T.StructType([T.StructField("city_name", T.StringType()), T.StructField("n", T.LongType())])


def test_report_round_trip_keeps_values(spark, scratch):
    # Made-up names: trailing and leading spaces, separators, quotes, a line
    # break, Cyrillic, NULL and the empty string.
    names = ["Tail ", " Lead", "semi;colon", 'quote"d', "two\nlines", "Йошкар-Ола", None, ""]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], NAMES)
    path = os.path.join(scratch, "report")
    write_report(df, path, [F.col("n").desc()])
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) == 1
    back = read_report(spark, path, NAMES).collect()
    assert [r.n for r in back] == list(range(len(names) - 1, -1, -1))
    got = {r.n: r.city_name for r in back}
    assert [got[i] for i in range(len(names))][:7] == names[:7]
    assert got[7] in ("", None)


def test_versions(spark, scratch):
    assert newest_version(spark, scratch) is None
    first = add_version(spark, scratch, lambda to: write_report(spark.range(3), to), "a")
    second = add_version(spark, scratch, lambda to: write_report(spark.range(2), to), "b")
    assert newest_version(spark, scratch) == newest_version(spark, scratch, "b") == second
    assert newest_version(spark, scratch, "a") == first and newest_version(spark, scratch, "c") is None


def test_write_lines_keeps_null_fields(spark, scratch):
    df = spark.createDataFrame([(1, None, "x"), (2, "a\tb", None)], "a int, b string, c string")
    write_lines(df, scratch + "/lines", "\t")
    assert sorted(r.value for r in spark.read.text(scratch + "/lines").collect()) == ["1\t\tx", "2\ta\tb\t"]


def test_key_value_split_at_first_separator(spark, scratch):
    path = os.path.join(scratch, "kv.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("1;a;b\n2\n;x\n")
    got = [tuple(r) for r in read_key_value(spark, path, ";", ("product_id", "price")).collect()]
    assert got == [("1", "a;b"), ("2", None), ("", "x")]


def test_delimited_gzip_and_glob(spark, scratch):
    folder = os.path.join(scratch, "demo")
    os.makedirs(folder)
    for i, text in enumerate(["1\t0\t10\t1\t5\t101\t1\n", "2\t0\tbad\t2\t5\t\t1\n"]):
        with gzip.open(os.path.join(folder, f"part-{i}.gz"), "wt", encoding="utf-8") as f:
            f.write(text)
    df = read_delimited(spark, folder + "/part-*.gz", SCHEMAS["demography"], "\t")
    assert df.schema == SCHEMAS["demography"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(1, 0, 10, 1, 5, 101, 1), (2, 0, None, 2, 5, None, 1)]


def test_external_table_leaves_files(spark, scratch):
    tables = data_dir("sf0.001")
    path = os.path.join(tables, "demography.parquet")
    with external_table(
        spark, "profiles_test", os.path.join(scratch, "db"), "demography", path, SCHEMAS["demography"]
    ) as table:
        assert spark.catalog.currentDatabase() == "profiles_test"
        frame = table.frame()
        assert frame.schema == SCHEMAS["demography"]
    assert spark.catalog.currentDatabase() == "default"
    assert not spark.catalog.databaseExists("profiles_test")
    assert frame.count() == load(spark, tables, "demography").count()


def test_external_csv_table(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "p.txt"), "w") as f:
        f.write("1\t0\t\\N\t1\t5\t101\t1\n")
    with external_table(
        spark, "profiles_csv", os.path.join(scratch, "db2"), "demography", folder, SCHEMAS["demography"], "csv", "\t"
    ) as table:
        got = [tuple(r) for r in table.frame().collect()]
    assert got == [(1, 0, None, 1, 5, 101, 1)]
    assert os.path.exists(os.path.join(folder, "p.txt"))


def test_writers_never_replace_what_is_there(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    taken = os.path.join(scratch, "keep")
    os.makedirs(taken)
    with open(os.path.join(taken, "notes.txt"), "w") as f:
        f.write("kept\n")
    for write in (write_report, write_table, lambda df, path: write_lines(df, path, ";")):
        with pytest.raises(AnalysisException):
            write(spark.range(2), taken)
    assert os.listdir(taken) == ["notes.txt"]


def test_database_folder_is_new_and_location_survives(spark, scratch):
    location = os.path.join(scratch, "shared")
    os.makedirs(location)
    with open(os.path.join(location, "other.txt"), "w") as f:
        f.write("kept\n")
    path = os.path.join(data_dir("sf0.001"), "demography.parquet")
    with external_table(spark, "profiles_keep", location, "demography", path, SCHEMAS["demography"]):
        pass
    assert os.path.exists(os.path.join(location, "other.txt"))


def test_file_pattern_selects_part_files(spark, scratch):
    folder = os.path.join(scratch, "parts")
    os.makedirs(folder)
    for name, text in [("part-0.txt", "1;a\n"), ("part-1.txt", "2;b\n"), ("README", "not data\n")]:
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    got = sorted(tuple(r) for r in read_key_value(spark, folder, ";", ("k", "v"), "part-*").collect())
    assert got == [("1", "a"), ("2", "b")]
