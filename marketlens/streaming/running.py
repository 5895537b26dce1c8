"""Running aggregates over a folder of arriving files.

Each job reads its source folder as a Structured Streaming file source,
applies the same DataFrame operators as the batch job, and keeps the
aggregate in Spark's state store. The checkpoint folder records which
files were consumed and the state after each micro-batch, so a stopped job
resumes without losing or double-counting rows. After every micro-batch
the complete current result is written to a Parquet table, which is what
readers query. A run keeps its last results only; those of earlier runs may be
deleted at any time, except for the newest.

The state holds one row per key: at most 26^3 prefixes, 13 months, one row per
watchlist product or per product and city, whatever the volume of input.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions import PRICE_TYPE, birth_month, half_up_mean, price_value
from marketlens.plans.common import Tables, work_dir
from marketlens.plans.prices import restrict_to_watchlist, typed_prices
from marketlens.plans.words import prefix_count
from marketlens.sources.sinks import add_version, newest_version
from marketlens.sources.tables import SCHEMAS, TABLE_FORMATS


#: A run keeps so many of its results. A reader has until as many more
#: micro-batches are through to finish with one.
KEPT_RESULTS = 10


def arriving(
    spark: SparkSession, table: str, path: str, files_per_batch: int | None, fmt: str = "parquet"
) -> DataFrame:
    """Files of ``table`` arriving in ``path``: Parquet, or with ``fmt='text'``
    the table's delimited export (plain lines for the book text)."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "parquet":
        return reader.schema(SCHEMAS[table]).parquet(path)
    kind, sep = TABLE_FORMATS[table]
    if kind == "lines":
        return reader.text(path)
    if kind != "delimited":
        raise ValueError(f"{table} has no streaming text reader")
    schema = SCHEMAS[table]
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = reader.schema(as_text).option("sep", sep).csv(path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete result under ``table_path``."""
    return spark.read.parquet(newest_version(spark, table_path))


def _writer(aggregate: DataFrame, table_path: str, checkpoint_path: str, keep: int = KEPT_RESULTS):
    run = time.time_ns()

    def store(batch: DataFrame, batch_id: int) -> None:
        # Folders of this run only are used again.
        add_version(batch.sparkSession, table_path, batch.write.mode("overwrite").parquet, name=f"{run}-{batch_id % keep}")

    return (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint_path)
    )


def run_to_table(aggregate: DataFrame, table_path: str, checkpoint_path: str) -> None:
    """Runs a streaming aggregate over all input available now, in
    micro-batches, writing the complete result to ``table_path`` after each
    one, and returns when the input is consumed (for scheduled runs)."""
    _writer(aggregate, table_path, checkpoint_path).trigger(availableNow=True).start().awaitTermination()


def start_to_table(
    aggregate: DataFrame, table_path: str, checkpoint_path: str, interval: str = "1 minute"
) -> StreamingQuery:
    """Starts a long-running streaming aggregate that picks up new files
    every ``interval`` and adds a result to ``table_path`` after each micro-batch;
    returns the running query (stop it with ``.stop()``)."""
    return _writer(aggregate, table_path, checkpoint_path).trigger(processingTime=interval).start()


def prefix_count_aggregate(
    spark: SparkSession, source: str, files_per_batch: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The streaming prefix count over book lines arriving in ``source``."""
    return prefix_count(arriving(spark, "corpus", source, files_per_batch, fmt))


def prefix_count_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Prefix counts of the book lines arriving as files in ``source``
    (Parquet, or text files with ``fmt='text'``); returns the running
    counts table."""
    aggregate = prefix_count_aggregate(spark, source, files_per_batch, fmt)
    run_to_table(aggregate, table_path, checkpoint_path)
    return latest(spark, table_path)


def birth_month_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Users per birth month over profile files arriving in ``source``
    (Parquet, or the tab-separated export with ``fmt='text'``)."""
    profiles = arriving(spark, "demography", source, files_per_batch, fmt)
    months = profiles.groupBy(birth_month(F.col("birth_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    run_to_table(months, table_path, checkpoint_path)
    months = latest(spark, table_path)
    return months.repartition(1).sortWithinPartitions(F.col("month").asc_nulls_first())


def price_stat_stream(
    spark: SparkSession,
    source: str,
    watchlist: DataFrame,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Watchlist price statistics over survey files arriving in ``source``
    (Parquet, or the ``;``-separated export with ``fmt='text'``); the
    watchlist is a fixed table joined to each micro-batch."""
    survey = arriving(spark, "prices", source, files_per_batch, fmt)
    rows = restrict_to_watchlist(typed_prices(survey), watchlist)
    stats = rows.groupBy("product_id").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_cnt"),
    )
    report = stats.select(
        "product_id",
        F.col("min_price").cast(PRICE_TYPE).alias("min_price"),
        F.col("max_price").cast(PRICE_TYPE).alias("max_price"),
        half_up_mean(F.col("price_sum"), F.col("price_cnt"), 2, 2).cast(PRICE_TYPE).alias("price_avg"),
    )
    run_to_table(report, table_path, checkpoint_path)
    return latest(spark, table_path)


def latest_prices_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """The current price list: the latest observed price of each product in each
    city, from dated survey rows arriving in ``source``.

    A row that arrives late never replaces a later observation, since the
    state keeps the greatest (date, observation) of each pair however the rows
    are dealt out over time.
    """
    history = arriving(spark, "price_history", source, files_per_batch, fmt)
    rows = history.withColumn("price", price_value(F.col("price"))).dropna(subset=["city_id", "product_id", "obs_date", "price"])
    newest = rows.groupBy("city_id", "product_id").agg(F.max(F.struct("obs_date", "obs_id", "price")).alias("newest"))
    current = newest.select(
        "city_id", "product_id", F.date_from_unix_date("newest.obs_date").alias("obs_date"), "newest.price"
    )
    run_to_table(current, table_path, checkpoint_path)
    return latest(spark, table_path)


# Jobs over a folder of arriving files, with all outputs under one folder.


def _places(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    out = (out_dir or work_dir(spark, job)).rstrip("/")
    return f"{out}/table", f"{out}/checkpoint"


def prefix_count_stream_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Prefix counts of the book lines that have arrived in ``<tables_dir>/corpus``."""
    return prefix_count_stream(spark, f"{tables_dir}/corpus", *_places(spark, "prefix_count_stream", out_dir), fmt=fmt)


def birth_month_stream_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Users per birth month of the profiles that have arrived in ``<tables_dir>/demography``."""
    return birth_month_stream(spark, f"{tables_dir}/demography", *_places(spark, "birth_month_stream", out_dir), fmt=fmt)


def price_stat_stream_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Price statistics of the survey rows that have arrived in ``<tables_dir>/prices``."""
    places = _places(spark, "price_stat_stream", out_dir)
    return price_stat_stream(spark, f"{tables_dir}/prices", Tables(spark, tables_dir)["watchlist"], *places, fmt=fmt)


def latest_prices_stream_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The current price list from the dated survey rows that have arrived in ``<tables_dir>/price_history``."""
    return latest_prices_stream(spark, f"{tables_dir}/price_history", *_places(spark, "latest_prices_stream", out_dir), fmt=fmt)
