"""Jobs over the profile files registered in place as an external table.

A database is created under a given location and selected, the profile files
are declared as a typed external table (nothing is copied), the query is
planned against the table, and the table and then the database are
dropped. The files stay where they were. The returned DataFrame is bound to
the files, not to the dropped catalog entry, so it can still be run.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.common import work_dir
from marketlens.plans.demography import birth_month_distribution
from marketlens.sources.catalog import current_database, external_table
from marketlens.sources.tables import SCHEMAS, table_path

log = logging.getLogger(__name__)


def _registered(
    spark: SparkSession, tables_dir: str, database: str | None, location: str | None, fmt: str
):
    db = database or f"profiles_{uuid.uuid4().hex[:12]}"
    loc = location or work_dir(spark, "profile_database")
    path = table_path(tables_dir, "demography", fmt)
    if fmt == "text":
        return external_table(spark, db, loc, "demography", path, SCHEMAS["demography"], "csv", "\t")
    return external_table(spark, db, loc, "demography", path, SCHEMAS["demography"])


def demography_external_table_job(
    spark: SparkSession,
    tables_dir: str,
    database: str | None = None,
    location: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Every profile row read through the external table (``fmt='text'``
    for the tab-separated export)."""
    with _registered(spark, tables_dir, database, location, fmt) as table:
        log.info("current database: %s", current_database(spark))
        rows = table.frame()
    return rows


def birth_month_distribution_job(
    spark: SparkSession,
    tables_dir: str,
    database: str | None = None,
    location: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Users per birth month, queried through the external table."""
    with _registered(spark, tables_dir, database, location, fmt) as table:
        log.info("current database: %s", current_database(spark))
        months = birth_month_distribution(table.frame())
    return months
