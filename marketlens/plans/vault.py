"""Orders of a food-delivery service as a Data Vault.

Suppliers are its restaurants, parts its dishes, and line items the dishes
ordered. Hubs hold the keys of things, links the keys that occur together, and
satellites what else was said about them, each different set of attributes once.

Tables only grow. A load compares keys, and for satellites a digest of the
attributes, with what is stored and appends what isn't there yet, hubs first.
So the same delivery loaded again adds nothing, and a load that failed halfway
is completed by running it again. Every row says when it was loaded and from
which table.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.common import Tables, work_dir

# For each hub its key, and the columns that name it: the thing's own table first.
HUBS = {
    "customer": ("customer_id", {"customer": "c_custkey", "orders": "o_custkey"}),
    "restaurant": ("restaurant_id", {"supplier": "s_suppkey", "lineitem": "l_suppkey"}),
    "dish": ("dish_id", {"part": "p_partkey", "lineitem": "l_partkey"}),
    "order": ("order_id", {"orders": "o_orderkey", "lineitem": "l_orderkey"}),
}

# For each link its table, and the columns with the keys of the hubs that it links.
LINKS = {
    "order_customer": ("orders", {"order_id": "o_orderkey", "customer_id": "o_custkey"}),
    "order_dish": ("lineitem", {"order_id": "l_orderkey", "restaurant_id": "l_suppkey", "dish_id": "l_partkey"}),
}

# For each satellite its table, the columns with its hub's or link's keys, and
# columns left out because a link holds them. All others are attributes.
SATELLITES = {
    "customer": ("customer", {"customer_id": "c_custkey"}, ()),
    "restaurant": ("supplier", {"restaurant_id": "s_suppkey"}, ()),
    "dish": ("part", {"dish_id": "p_partkey"}, ()),
    "order": ("orders", {"order_id": "o_orderkey"}, ("o_custkey",)),
    "order_dish": (*LINKS["order_dish"], ()),
}

TABLES = [*(f"hub_{h}" for h in HUBS), *(f"link_{k}" for k in LINKS), *(f"sat_{s}" for s in SATELLITES)]


def hub_rows(delivery: Mapping[str, DataFrame], hub: str) -> DataFrame:
    """Each key of a hub that a delivery names, with the first table that does."""
    key, columns = HUBS[hub]
    named = [
        delivery[table].select(F.col(column).alias(key), F.lit(place).alias("place")) for place, (table, column) in enumerate(columns.items())
    ]
    # One row per key and task crosses the network, however often a key is named.
    keys = functools.reduce(DataFrame.union, named).where(F.col(key).isNotNull()).groupBy(key).agg(F.min("place").alias("place"))
    return keys.select(key, F.get(F.array(*map(F.lit, columns)), F.col("place")).alias("record_source"))


def link_rows(delivery: Mapping[str, DataFrame], link: str) -> DataFrame:
    """Each combination of keys, none of them NULL, that a delivery holds."""
    table, columns = LINKS[link]
    keys = delivery[table].select(*[F.col(c).alias(k) for k, c in columns.items()]).dropna().distinct()
    return keys.withColumn("record_source", F.lit(table))


def satellite_rows(delivery: Mapping[str, DataFrame], satellite: str) -> DataFrame:
    """Each different set of a key's attributes, NULL equal to NULL, with its digest."""
    table, columns, left_out = SATELLITES[satellite]
    rows = delivery[table]
    names = [c for c in rows.columns if c not in columns.values() and c not in left_out]
    attributes = [F.col(c).alias(c.split("_", 1)[1]) for c in names]
    rows = rows.select(*[F.col(c).alias(k) for k, c in columns.items()], *attributes)
    rows = rows.dropna(subset=list(columns)).distinct()
    # As text, since JSON cuts times to milliseconds. NULLs have no entry.
    said = F.to_json(F.struct(*[F.col(c).cast("string") for c in rows.columns[len(columns) :]]))
    return rows.withColumn("attributes_sha256", F.sha2(said, 256)).withColumn("record_source", F.lit(table))


def insert_new(rows: DataFrame, path: str, key: list[str]) -> None:
    """Appends to the table at ``path`` the ``rows`` whose ``key`` it doesn't hold.

    Only the key columns of the stored rows are read, and none is written again.
    """
    try:
        held = rows.sparkSession.read.schema(rows.schema).parquet(path).select(*key)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        rows = rows.join(held, key, "left_anti")
    rows.write.mode("append").parquet(path)


def load_vault(delivery: Mapping[str, DataFrame], folder: str, loaded_at: dt.datetime | None = None) -> None:
    """Adds to the vault in ``folder`` what a delivery of the five tables brings.

    Hubs are loaded before links and these before satellites, so that no key
    in them ever lacks its hub or link. One load may run at a time.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)

    def add(table: str, rows: DataFrame, key: list[str]) -> None:
        insert_new(rows.withColumn("load_time", F.lit(loaded_at)), f"{folder.rstrip('/')}/{table}", key)

    for hub, (key, _) in HUBS.items():
        add(f"hub_{hub}", hub_rows(delivery, hub), [key])
    for link, (_, columns) in LINKS.items():
        add(f"link_{link}", link_rows(delivery, link), list(columns))
    for satellite, (_, columns, _) in SATELLITES.items():
        add(f"sat_{satellite}", satellite_rows(delivery, satellite), [*columns, "attributes_sha256"])


def vault_counts(spark: SparkSession, folder: str) -> DataFrame:
    """table_name and row_cnt of every table of the vault."""
    counts = (
        spark.read.parquet(f"{folder.rstrip('/')}/{table}").agg(F.count(F.lit(1)).alias("row_cnt")).select(F.lit(table).alias("table_name"), "row_cnt")
        for table in TABLES
    )
    return functools.reduce(DataFrame.union, counts)


def food_delivery_data_vault_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the orders into hubs, links and satellites; returns each table's row count."""
    folder = out_dir or work_dir(spark, "food_delivery_data_vault")
    load_vault(Tables(spark, tables_dir), folder)
    return vault_counts(spark, folder)
