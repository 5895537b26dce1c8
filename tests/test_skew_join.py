"""The skew-safe join against a brute-force pairing of the same rows."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from marketlens.operators import skew_safe_join


def brute(left, right, how):
    out = collections.Counter()
    for lk, lv in left:
        matches = [rv for rk, rv in right if lk is not None and rk == lk]
        if matches:
            for rv in matches:
                out[(lk, lv, rv)] += 1
        elif how == "left":
            out[(lk, lv, None)] += 1
    return out


# One hot key holding most rows, many of them identical; a NULL key; a key
# present on one side only.
LEFT = [(1, "a")] * 40 + [(1, f"x{i}") for i in range(12)] + [(2, "b"), (2, "b"), (3, "c"), (None, "n")]
RIGHT = [(1, "p")] * 7 + [(1, "q"), (2, "r"), (4, "s"), (None, "t")]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("chunk_rows", [1, 3, 1000])
@pytest.mark.parametrize("pairs_per_task", [1, 20])
def test_matches_brute_force(spark, how, chunk_rows, pairs_per_task):
    left = spark.createDataFrame(LEFT, "k long, lv string")
    right = spark.createDataFrame(RIGHT, "k long, rv string")
    got = skew_safe_join(left, right, "k", how, pairs_per_task=pairs_per_task, chunk_rows=chunk_rows)
    assert got.columns == ["k", "lv", "rv"]
    assert collections.Counter(tuple(r) for r in got.collect()) == brute(LEFT, RIGHT, how)


def test_hot_key_is_spread_over_tasks(spark):
    left = spark.createDataFrame(LEFT, "k long, lv string")
    right = spark.createDataFrame(RIGHT, "k long, rv string")
    got = skew_safe_join(left, right, "k", "inner", pairs_per_task=20, chunk_rows=3)
    # Tiny inputs would otherwise be broadcast or coalesced into one task.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        per_task = got.where(F.col("k") == 1).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert len(per_task) > 1
    assert sum(r["count"] for r in per_task) == 52 * 8


def test_empty_sides(spark):
    left = spark.createDataFrame([], "k long, lv string")
    right = spark.createDataFrame(RIGHT, "k long, rv string")
    assert skew_safe_join(left, right, "k").count() == 0
    assert skew_safe_join(right.withColumnRenamed("rv", "lv"), left.withColumnRenamed("lv", "rv"), "k", "left").count() == len(RIGHT)


def test_clashing_columns_are_refused(spark):
    left = spark.createDataFrame(LEFT, "k long, v string")
    right = spark.createDataFrame(RIGHT, "k long, v string")
    with pytest.raises(ValueError):
        skew_safe_join(left, right, "k")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_plain_path_when_nothing_is_hot(spark, how):
    left = spark.createDataFrame(LEFT, "k long, lv string")
    right = spark.createDataFrame(RIGHT, "k long, rv string")
    got = skew_safe_join(left, right, "k", how)
    assert got.columns == ["k", "lv", "rv"]
    assert collections.Counter(tuple(r) for r in got.collect()) == brute(LEFT, RIGHT, how)


def test_group_of_copies_holding_a_third_of_rows_is_spread(spark):
    # 150,000 left rows: 50,000 identical copies on key 0, the rest one row
    # per key; key 0 has three partners on the right.
    left = spark.range(150_000).select(
        F.when(F.col("id") < 50_000, F.lit(0)).otherwise(F.col("id")).alias("k"),
        F.when(F.col("id") < 50_000, F.lit("same")).otherwise(F.col("id").cast("string")).alias("lv"),
    )
    right = spark.range(3).select(F.lit(0).cast("long").alias("k"), F.col("id").cast("string").alias("rv"))
    cold = spark.range(50_000, 50_999).select(F.col("id").alias("k"), F.lit("r").alias("rv"))
    right = right.unionByName(cold)
    joined = skew_safe_join(left, right, "k", pairs_per_task=5_000, chunk_rows=1_000)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        per_task = (
            joined.where(F.col("k") == 0).groupBy(F.spark_partition_id().alias("task")).count().collect()
        )
        total = joined.count()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    hot_rows = sum(r["count"] for r in per_task)
    assert hot_rows == 150_000 and total == 150_000 + 999
    assert max(r["count"] for r in per_task) < hot_rows / 2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_key_heavy_on_the_right_only_is_spread(spark, how):
    left = spark.range(4_000).select((F.col("id") % 1_000).alias("k"), F.col("id").alias("lv"))
    right = spark.range(200_000).select(
        F.when(F.col("id") < 150_000, F.lit(7)).otherwise(F.col("id") % 1_000).alias("k"), F.col("id").alias("rv")
    )
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = skew_safe_join(left, right, "k", how, pairs_per_task=5_000)
        per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sum(per_task) == 800_000
    assert max(per_task) < 800_000 / 3
