"""Materializing small intermediate results."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materializes ``df`` once into the session's checkpoint folder and
    returns a frame that reads it back.

    Used for small intermediate results that several later steps read (or
    that decide the shape of a plan), so the large inputs behind them are
    scanned and shuffled only once. The folder is the shared one named by
    ``spark.checkpoint.dir``.
    """
    try:
        sc = df.sparkSession.sparkContext
    except PySparkException:
        # A remote (Spark Connect) session: the server's checkpoint folder applies.
        return df.checkpoint(eager=True)
    if sc.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise ValueError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
