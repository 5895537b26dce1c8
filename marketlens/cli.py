"""Command-line runner: ``spark-submit marketlens/cli.py JOB --tables DIR``.

Runs one job on a folder of input tables and stores its result as Parquet
(``--out``), or prints the first rows (``--show N``). ``--list`` names the
jobs; ``--explain`` prints the physical plan Spark chose for the result.
Jobs that write their own outputs (reports, quarantine tables, text lines)
take ``--job-out`` for that folder; ``--set name=value`` gives any other
parameter of the job, such as ``country`` or ``as_of``. The streaming jobs
read what has arrived in ``<tables>/<table>`` and go on from there next time
when given the same ``--job-out``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

if not __package__:
    # Run as a file (spark-submit marketlens/cli.py): make the package importable.
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from marketlens.plans import activity, customers, demography, external, forecast, history, orders, prices, products, report, shop, vault, words
from marketlens.session import apply_settings, scale_settings
from marketlens.streaming import closed_months, deliveries, running

JOBS: dict[str, Callable[..., DataFrame]] = {
    "birth_month_distribution": external.birth_month_distribution_job,
    "demography_external_table": external.demography_external_table_job,
    "user_ages": demography.user_ages_job,
    "age_distribution": demography.age_distribution_job,
    "birth_month_by_country": demography.birth_month_by_country_job,
    "gender_share_by_country": demography.gender_share_by_country_job,
    "location_demography": demography.location_demography_job,
    "unmapped_locations": demography.unmapped_locations_job,
    "demography_repeats": demography.demography_repeats_job,
    "distinct_users_approx": demography.distinct_users_approx_job,
    "registration_month_distribution": demography.registration_month_distribution_job,
    "city_crosswalk": demography.city_crosswalk_job,
    "login_region_distribution": demography.login_region_distribution_job,
    "location_price_demography": report.location_price_demography_job,
    "age_band_price_exposure": report.age_band_price_exposure_job,
    "watchlist_coverage": prices.watchlist_coverage_job,
    "price_median_approx": prices.price_median_approx_job,
    "price_text_quality": prices.price_text_quality_job,
    "prices_parse": prices.prices_parse_job,
    "city_product_means": prices.city_product_means_job,
    "above_average_cities": prices.above_average_cities_job,
    "above_average_cities_unrestricted": prices.above_average_cities_unrestricted_job,
    "above_average_city_products": prices.above_average_city_products_job,
    "above_global_average_cities": prices.above_global_average_cities_job,
    "eligible_city_count": prices.eligible_city_count_job,
    "city_price_index": prices.city_price_index_job,
    "city_price_extremes": products.city_price_extremes_job,
    "monthly_city_price_index": prices.monthly_city_price_index_job,
    "price_demography_correlation": report.price_demography_correlation_job,
    "food_delivery_star_schema": orders.food_delivery_star_schema_job,
    "food_delivery_data_vault": vault.food_delivery_data_vault_job,
    "dishes_ordered_together": customers.dishes_ordered_together_job,
    "customer_retention": customers.customer_retention_job,
    "active_users": activity.active_users_job,
    "price_at_registration": history.price_at_registration_job,
    "price_periods": history.price_periods_job,
    "price_list_changes": history.price_list_changes_job,
    "price_forecast": forecast.price_forecast_job,
    "price_outliers": prices.price_outliers_job,
    "user_subtotals": demography.user_subtotals_job,
    "price_stat": report.price_stat_job,
    "price_stat_unrestricted": report.price_stat_unrestricted_job,
    "ok_dem": report.ok_dem_job,
    "ok_dem_unrestricted": report.ok_dem_unrestricted_job,
    "ok_dem_top_cities": report.ok_dem_top_cities_job,
    "extreme_cities": report.extreme_cities_job,
    "extreme_cities_unrestricted": report.extreme_cities_unrestricted_job,
    "product_stat": report.product_stat_job,
    "product_stat_unrestricted": report.product_stat_unrestricted_job,
    "city_price_report": report.city_price_report_job,
    "city_price_report_unrestricted": report.city_price_report_unrestricted_job,
    "product_price_join": shop.product_price_join_job,
    "product_price_left_join": shop.product_price_left_join_job,
    "shop_product_parse": shop.shop_product_parse_job,
    "shop_price_parse": shop.shop_price_parse_job,
    "shop_tagged_union": shop.shop_tagged_union_job,
    "shop_join_fanout": shop.shop_join_fanout_job,
    "shop_price_stats": shop.shop_price_stats_job,
    "prefix_count": words.prefix_count_job,
    "prefix_count_unicode": words.prefix_count_unicode_job,
    "word_count": words.word_count_job,
    "prefix_top": words.prefix_top_job,
}

# Jobs that go on from where they stopped, over folders of arriving files.
STREAMS: dict[str, Callable[..., DataFrame]] = {
    "prefix_count_stream": running.prefix_count_stream_job,
    "birth_month_stream": running.birth_month_stream_job,
    "price_stat_stream": running.price_stat_stream_job,
    "latest_prices_stream": running.latest_prices_stream_job,
    "closed_month_prices_stream": closed_months.closed_month_prices_stream_job,
    "delivery_times_stream": deliveries.delivery_times_stream_job,
}

# Keyword arguments through which jobs take a folder for their own outputs.
_OUTPUT_ARGS = ("out_dir", "quarantine_dir", "location")


def run(
    spark: SparkSession, job: str, tables: str, job_out: str | None = None, settings: dict[str, str] | None = None
) -> DataFrame:
    """Runs ``job`` on the tables folder; ``job_out`` is passed to jobs that
    store outputs of their own, ``settings`` holds further parameters as text."""
    fn = (JOBS | STREAMS)[job]
    params = inspect.signature(fn).parameters
    kwargs: dict[str, object] = {}
    for name, value in (settings or {}).items():
        if name not in params:
            raise ValueError(f"{job} has no parameter {name}; it has {', '.join(list(params)[2:]) or 'none'}")
        kwargs[name] = int(value) if isinstance(params[name].default, int) else value
    if job_out is not None:
        kwargs.update([(name, job_out) for name in _OUTPUT_ARGS if name in params][:1])
    return fn(spark, tables, **kwargs)


def main(argv: list[str] | None = None) -> int:
    """Parses the command line, runs the job and returns the exit status."""
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--tables", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="store the result here as Parquet")
    parser.add_argument("--job-out", help="folder for the job's own outputs")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--shuffle-gb", type=float, help="size Spark's partitions for a largest shuffle of so many GB")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted((JOBS | STREAMS).items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS | STREAMS or not args.tables:
        parser.error("give a known job and --tables")
    spark = SparkSession.builder.appName(f"marketlens-{args.job}").getOrCreate()
    # Jobs report what they do, such as the database they work in.
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    if args.shuffle_gb is not None:
        apply_settings(spark, scale_settings(int(args.shuffle_gb * 1e9), spark.sparkContext.defaultParallelism))
    result = run(spark, args.job, args.tables, args.job_out, dict(s.split("=", 1) for s in args.set))
    if args.explain:
        result.explain("formatted")
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not (args.out or args.explain):
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
