"""External tables: delimited or Parquet files made queryable in place.

A database is created under a chosen location and selected; the table is
declared over the existing files (no copy), queried, and finally the table
and then the database are dropped. Dropping an external table removes only
the catalog entry, so the files stay readable.

Dropping a database can remove its folder, so each database gets a new
folder of its own under the given location, never the location itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class ExternalTable:
    """A registered external table and the database that holds it."""

    spark: SparkSession
    database: str
    name: str

    @property
    def qualified(self) -> str:
        """``database.table`` with both names quoted."""
        return f"{_ident(self.database)}.{_ident(self.name)}"

    def frame(self) -> DataFrame:
        """The table's rows."""
        return self.spark.table(self.qualified)


def create_database(spark: SparkSession, database: str, location: str) -> str:
    """Creates ``database`` in a new folder under ``location`` and selects
    it; returns the database's folder."""
    folder = f"{location.rstrip('/')}/{database}-{uuid.uuid4().hex[:12]}.db"
    spark.sql(f"CREATE DATABASE {_ident(database)} LOCATION {_literal(folder)}")
    spark.catalog.setCurrentDatabase(database)
    return folder


def current_database(spark: SparkSession) -> str:
    """Name of the selected database."""
    return spark.catalog.currentDatabase()


def register_external(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    sep: str | None = None,
    null_value: str = "\\N",
) -> ExternalTable:
    """Declares table ``database.name`` over the files at ``path``.

    ``fmt`` is ``parquet`` or ``csv``; for ``csv``, ``sep`` is the field
    separator and ``null_value`` the text read as NULL (``\\N`` by default,
    as in files exported from Hive).
    """
    cols = ", ".join(f"{_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    options = ""
    if fmt == "csv":
        opts = {"sep": sep or ",", "header": "false", "nullValue": null_value}
        options = " OPTIONS (" + ", ".join(f"{_literal(k)} {_literal(v)}" for k, v in opts.items()) + ")"
    table = ExternalTable(spark, database, name)
    spark.sql(
        f"CREATE TABLE {table.qualified} ({cols}) USING {fmt}{options} LOCATION {_literal(path)}"
    )
    return table


def drop_external(table: ExternalTable, then_use: str = "default") -> None:
    """Drops the table, then its database (selecting ``then_use`` if the
    database was selected); the data files stay in place."""
    spark = table.spark
    spark.sql(f"DROP TABLE IF EXISTS {table.qualified}")
    if current_database(spark) == table.database:
        spark.catalog.setCurrentDatabase(then_use)
    spark.sql(f"DROP DATABASE IF EXISTS {_ident(table.database)}")


@contextmanager
def external_table(
    spark: SparkSession,
    database: str,
    location: str,
    name: str,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    sep: str | None = None,
) -> Iterator[ExternalTable]:
    """Creates the database and the external table, yields it, then drops
    both and selects the database that was selected before."""
    before = current_database(spark)
    create_database(spark, database, location)
    try:
        table = register_external(spark, database, name, path, schema, fmt, sep)
        yield table
    finally:
        drop_external(ExternalTable(spark, database, name), before)
