"""From raw documents to a training mix: toxic documents, copies, near copies
and benchmark passages go, and what is left is mixed from its sources.

Each stage works on all that the one before kept and is written as Parquet. A
run that was given a name and stopped goes on after the last stage written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import curriculum, decontamination, exact_dedup, simhash, toxicity
from marketlens.llm.tables import table
from marketlens.sources import add_version, newest_version


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a model trained on the labels finds toxic."""
    return toxicity.drop_toxic(docs, table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of nearly equal texts."""
    return simhash.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat passages of the benchmark."""
    return decontamination.drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the documents in training order, some of them used twice."""
    return curriculum.training_order(docs, curriculum.ranked_schedule(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("mix of sources", mixed),
]


def run(spark: SparkSession, sf_dir: str, name: str = "") -> DataFrame:
    """Applies all stages to the documents of a folder of tables.

    Each stage is stored under the shared folder named by
    ``spark.checkpoint.dir`` and read back for the next. Stages that an earlier
    run of this ``name`` completed over the same folder are not run again.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a shared folder")
    folder = f"{shared.rstrip('/')}/corpus_pipeline/{name or uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stored = newest_version(spark, path, sf_dir) if name else None
        stored = stored or add_version(spark, path, stage(spark, docs, sf_dir).write.parquet, sf_dir)
        docs = spark.read.parquet(stored)
    return docs
