"""Helpers shared by the job entry points."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.lineage import cut_lineage
from marketlens.sources.tables import load, read_table, table_path

__all__ = ["DEFAULT_AS_OF", "DEFAULT_COUNTRY", "Tables", "cut_lineage", "work_dir"]

# Defaults of the demography reports: the country whose users are reported
# and the date on which ages are taken.
DEFAULT_COUNTRY = "Россия"
DEFAULT_AS_OF = "2023-03-01"


class Tables:
    """Input tables of one dataset, read lazily with their declared schemas.

    ``root`` is a folder holding ``<name>.parquet`` or the delimited export
    ``<name>`` (a file, or a folder of part files); with ``fmt='auto'`` each
    table is read from whichever is there, Parquet first. ``paths``
    overrides the location of single tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        fmt: str = "auto",
        paths: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.paths = dict(paths or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.paths:
            fmt = "parquet" if self.fmt == "auto" else self.fmt
            return read_table(self.spark, self.paths[name], name, fmt)
        if self.root is None:
            raise KeyError(f"no location for table {name}")
        if self.fmt != "auto":
            return load(self.spark, self.root, name, self.fmt)
        try:
            return load(self.spark, self.root, name, "parquet")
        except AnalysisException:
            pass
        try:
            return load(self.spark, self.root, name, "text")
        except AnalysisException as missing:
            raise FileNotFoundError(
                f"table {name}: neither {table_path(self.root, name)} nor "
                f"{table_path(self.root, name, 'text')} exists"
            ) from missing


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's stored outputs when the caller gives none.

    It lies under the shared folder the session names in
    ``spark.checkpoint.dir``, so every executor of a cluster can reach it;
    each call gets its own subfolder, so outputs of earlier runs are never
    mistaken for this run's.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            f"{job}: pass an output folder or set spark.checkpoint.dir to a shared folder"
        )
    return f"{root.rstrip('/')}/marketlens/{job}/{uuid.uuid4().hex}"

