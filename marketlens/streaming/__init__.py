"""Counts kept up to date while input files keep arriving."""

from marketlens.streaming.closed_months import closed_month_prices_stream
from marketlens.streaming.deliveries import delivery_times_stream
from marketlens.streaming.running import (
    birth_month_stream,
    latest_prices_stream,
    prefix_count_aggregate,
    prefix_count_stream,
    price_stat_stream,
    run_to_table,
    start_to_table,
)

__all__ = [
    "birth_month_stream",
    "closed_month_prices_stream",
    "delivery_times_stream",
    "latest_prices_stream",
    "prefix_count_aggregate",
    "prefix_count_stream",
    "price_stat_stream",
    "run_to_table",
    "start_to_table",
]
