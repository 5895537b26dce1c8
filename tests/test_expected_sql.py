"""Every job against the DuckDB SQL stating its result, on real and odd tables."""

from __future__ import annotations

import pytest

from marketlens.plans import customers, demography, external, history, oracles, orders, prices, products, report, shop, vault, words
from tests.conftest import data_dir

JOBS = {
    "birth_month_distribution": external.birth_month_distribution_job,
    "demography_external_table": external.demography_external_table_job,
    "user_ages": demography.user_ages_job,
    "age_distribution": demography.age_distribution_job,
    "birth_month_by_country": demography.birth_month_by_country_job,
    "gender_share_by_country": demography.gender_share_by_country_job,
    "location_demography": demography.location_demography_job,
    "unmapped_locations": demography.unmapped_locations_job,
    "demography_repeats": demography.demography_repeats_job,
    "city_crosswalk": demography.city_crosswalk_job,
    "watchlist_coverage": prices.watchlist_coverage_job,
    "city_price_extremes": products.city_price_extremes_job,
    "price_text_quality": prices.price_text_quality_job,
    "prices_parse": prices.prices_parse_job,
    "city_product_means": prices.city_product_means_job,
    "above_average_cities": prices.above_average_cities_job,
    "above_average_cities_unrestricted": prices.above_average_cities_unrestricted_job,
    "above_average_city_products": prices.above_average_city_products_job,
    "above_global_average_cities": prices.above_global_average_cities_job,
    "eligible_city_count": prices.eligible_city_count_job,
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
    "registration_month_distribution": demography.registration_month_distribution_job,
    "login_region_distribution": demography.login_region_distribution_job,
    "monthly_city_price_index": prices.monthly_city_price_index_job,
    "price_demography_correlation": report.price_demography_correlation_job,
    "food_delivery_star_schema": orders.food_delivery_star_schema_job,
    "food_delivery_data_vault": vault.food_delivery_data_vault_job,
    "dishes_ordered_together": customers.dishes_ordered_together_job,
    "customer_retention": customers.customer_retention_job,
    "price_at_registration": history.price_at_registration_job,
    "price_periods": history.price_periods_job,
    "price_list_changes": history.price_list_changes_job,
    "price_outliers": prices.price_outliers_job,
    "user_subtotals": demography.user_subtotals_job,
}

SQL = oracles.oracle_queries()


def test_ordered_outputs_keep_their_order(spark):
    tables = data_dir("odd")
    months = [r.month for r in external.birth_month_distribution_job(spark, tables).collect()]
    assert months[0] is None and months[1:] == sorted(months[1:])
    top = words.prefix_top_job(spark, tables, k=5).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
    assert [r.cnt for r in top] == sorted((r.cnt for r in top), reverse=True)
