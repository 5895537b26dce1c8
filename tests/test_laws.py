"""Invariants that hold whatever the data: counts are conserved, parts add
up to wholes, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from marketlens.plans import demography, external, prices, report, shop, words
from marketlens.plans.common import Tables
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

ODD = data_dir("odd")


def test_join_rows_equal_sum_of_fanout_pairs(spark, scratch):
    pairs = shop.shop_join_fanout_job(spark, ODD).agg(F.sum("pairs")).first()[0]
    assert shop.product_price_join_job(spark, ODD, scratch).count() == pairs


def test_parse_accounts_for_every_row(spark, scratch):
    t = Tables(spark, ODD)
    ok, bad = shop.shop_products(t["shop_product"])
    assert ok.count() + bad.count() == t["shop_product"].count()
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"bad id", "missing description"}
    assert prices.prices_parse_job(spark, ODD, scratch + "/q").count() == t["prices"].count()
    q = spark.read.parquet(scratch + "/q")
    assert q.where(F.col("price").isNull()).count() == 0


def test_counts_are_conserved(spark):
    t = Tables(spark, ODD)
    n = t["demography"].count()
    assert external.birth_month_distribution_job(spark, ODD).agg(F.sum("cnt")).first()[0] == n
    assert demography.birth_month_by_country_job(spark, ODD).agg(F.sum("cnt")).first()[0] == n
    q = prices.price_text_quality_job(spark, ODD)
    totals = q.agg(F.sum("row_cnt"), F.sum(F.col("missing_cnt") + F.col("unreadable_cnt"))).first()
    assert totals[0] == t["prices"].count() and totals[1] <= totals[0]


def test_report_bounds(spark):
    ok = report.ok_dem_rows(spark, ODD)
    assert ok.where(F.col("men_cnt") + F.col("women_cnt") > F.col("user_cnt")).count() == 0
    assert report.product_stat_rows(spark, ODD).count() <= 4
    assert report.extreme_cities_job(spark, ODD).count() == 4


def test_word_counts_roll_up_to_prefix_counts(spark):
    wc = words.word_count_job(spark, ODD).where(F.length("word") >= 3)
    rolled = wc.groupBy(F.substring("word", 1, 3).alias("prefix")).agg(F.sum("cnt").alias("cnt"))
    corpus = Tables(spark, ODD)["corpus"]
    assert_same_rows(rolled.collect(), words.prefix_count(corpus).collect(), "roll-up")


def test_unicode_count_agrees_on_ascii_lines(spark):
    corpus = Tables(spark, ODD)["corpus"]
    ascii_lines = corpus.where(~F.col("value").rlike("[^\\x00-\\x7F]"))
    assert_same_rows(
        words.prefix_count_unicode(ascii_lines).collect(), words.prefix_count(ascii_lines).collect(), "ascii"
    )


def test_partitioning_does_not_change_results(spark):
    corpus = Tables(spark, ODD)["corpus"]
    one = words.prefix_count(corpus.coalesce(1)).collect()
    many = words.prefix_count(corpus.repartition(13)).collect()
    assert collections.Counter(map(tuple, one)) == collections.Counter(map(tuple, many))
    p = prices.typed_prices(Tables(spark, ODD)["prices"])
    w = Tables(spark, ODD)["watchlist"]
    assert_same_rows(
        prices.price_stat(p.coalesce(1), w).collect(), prices.price_stat(p.repartition(11), w).collect(), "stats"
    )


def test_results_do_not_depend_on_session_time_zone(spark):
    jobs = [
        external.birth_month_distribution_job,
        demography.registration_month_distribution_job,
        demography.age_distribution_job,
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kamchatka"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([sorted(map(tuple, job(spark, ODD).collect()), key=str) for job in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
