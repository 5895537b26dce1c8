"""Typed readers for the input tables.

Every table can be read from Parquet (``<root>/<name>.parquet``, a file or a
folder of part files) or from the headerless delimited text it was exported
as (``<root>/<name>``: a file, a folder of part files, a glob, gzip allowed).
Either way the result has the declared column names and types, so every job
sees the same schema. Values that do not fit a declared type become NULL
(``try_cast``) rather than failing the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of each input table, columns in file order.
SCHEMAS: dict[str, T.StructType] = {
    "prices": T.StructType(
        [
            T.StructField("city_id", T.IntegerType()),
            T.StructField("product_id", T.IntegerType()),
            T.StructField("price", T.StringType()),
        ]
    ),
    "price_history": T.StructType(
        [
            T.StructField("obs_id", T.LongType()),
            T.StructField("export_date", T.IntegerType()),
            T.StructField("obs_date", T.IntegerType()),
            T.StructField("city_id", T.IntegerType()),
            T.StructField("product_id", T.IntegerType()),
            T.StructField("price", T.StringType()),
        ]
    ),
    "cities": T.StructType(
        [T.StructField("city_name", T.StringType()), T.StructField("city_id", T.IntegerType())]
    ),
    "products": T.StructType(
        [
            T.StructField("product_name", T.StringType()),
            T.StructField("product_id", T.IntegerType()),
        ]
    ),
    "watchlist": T.StructType([T.StructField("product_id", T.IntegerType())]),
    "demography": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("create_date", T.LongType()),
            T.StructField("birth_date", T.IntegerType()),
            T.StructField("gender", T.ByteType()),
            T.StructField("id_country", T.LongType()),
            T.StructField("id_location", T.IntegerType()),
            T.StructField("login_region", T.IntegerType()),
        ]
    ),
    "countries": T.StructType(
        [T.StructField("country_id", T.LongType()), T.StructField("name", T.StringType())]
    ),
    "city_map": T.StructType(
        [
            T.StructField("city_ok_id", T.IntegerType()),
            T.StructField("city_rs_id", T.IntegerType()),
        ]
    ),
    "shop_product": T.StructType(
        [T.StructField("product_id", T.StringType()), T.StructField("description", T.StringType())]
    ),
    "shop_price": T.StructType(
        [T.StructField("product_id", T.StringType()), T.StructField("price", T.StringType())]
    ),
    "corpus": T.StructType([T.StructField("value", T.StringType())]),
    "customer": T.StructType(
        [
            T.StructField("c_custkey", T.LongType()),
            T.StructField("c_name", T.StringType()),
            T.StructField("c_nationkey", T.IntegerType()),
            T.StructField("c_acctbal", T.DoubleType()),
            T.StructField("c_mktsegment", T.StringType()),
        ]
    ),
    "supplier": T.StructType(
        [
            T.StructField("s_suppkey", T.LongType()),
            T.StructField("s_name", T.StringType()),
            T.StructField("s_nationkey", T.IntegerType()),
            T.StructField("s_acctbal", T.DoubleType()),
        ]
    ),
    "part": T.StructType(
        [
            T.StructField("p_partkey", T.LongType()),
            T.StructField("p_name", T.StringType()),
            T.StructField("p_brand", T.StringType()),
            T.StructField("p_type", T.StringType()),
            T.StructField("p_size", T.IntegerType()),
            T.StructField("p_retailprice", T.DoubleType()),
        ]
    ),
    "orders": T.StructType(
        [
            T.StructField("o_orderkey", T.LongType()),
            T.StructField("o_custkey", T.LongType()),
            T.StructField("o_orderstatus", T.StringType()),
            T.StructField("o_totalprice", T.DoubleType()),
            T.StructField("o_orderdate", T.TimestampNTZType()),
            T.StructField("o_orderpriority", T.StringType()),
        ]
    ),
    "lineitem": T.StructType(
        [
            T.StructField("l_orderkey", T.LongType()),
            T.StructField("l_partkey", T.LongType()),
            T.StructField("l_suppkey", T.LongType()),
            T.StructField("l_linenumber", T.IntegerType()),
            T.StructField("l_quantity", T.DoubleType()),
            T.StructField("l_extendedprice", T.DoubleType()),
            T.StructField("l_discount", T.DoubleType()),
            T.StructField("l_tax", T.DoubleType()),
            T.StructField("l_returnflag", T.StringType()),
            T.StructField("l_linestatus", T.StringType()),
            T.StructField("l_shipdate", T.TimestampNTZType()),
        ]
    ),
    "events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("ts", T.TimestampNTZType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("props", T.StringType()),
        ]
    ),
}

# How each table is laid out as exported text: ("delimited", separator) for
# CSV-like files, ("key_value", separator) for lines split at the first
# separator only, ("lines", None) for plain text.
TABLE_FORMATS: dict[str, tuple[str, str | None]] = {
    "prices": ("delimited", ";"),
    "price_history": ("delimited", ";"),
    "cities": ("delimited", ";"),
    "products": ("delimited", ";"),
    "watchlist": ("delimited", ","),
    "demography": ("delimited", "\t"),
    "countries": ("delimited", ","),
    "city_map": ("delimited", "\t"),
    "shop_product": ("key_value", "\t"),
    "shop_price": ("key_value", ";"),
    "corpus": ("lines", None),
    "customer": ("delimited", "|"),
    "supplier": ("delimited", "|"),
    "part": ("delimited", "|"),
    "orders": ("delimited", "|"),
    "lineitem": ("delimited", "|"),
    "events": ("delimited", "\t"),
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root``."""
    root = root.rstrip("/")
    return f"{root}/{name}.parquet" if fmt == "parquet" else f"{root}/{name}"


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects the declared columns in order, each cast to its declared type."""
    cols: list[Column] = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_lines(spark: SparkSession, path: str, file_pattern: str | None = None) -> DataFrame:
    """One row per line of text files (``value``); gzip is read directly.

    ``path`` is a file, a folder of part files or a glob; ``file_pattern``
    (e.g. ``part-*.gz``) keeps only the files of a folder whose names match.
    """
    reader = spark.read
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.text(path)


def read_key_value(
    spark: SparkSession,
    path: str,
    sep: str,
    names: tuple[str, str] = ("key", "value"),
    file_pattern: str | None = None,
) -> DataFrame:
    """Lines split at the first ``sep`` into two text columns.

    Quotes are ordinary characters and later separators stay in the value.
    A line without ``sep`` gives a NULL value; nothing is dropped here.
    """
    parts = F.split(F.col("value"), F.lit(sep), 2)
    return read_lines(spark, path, file_pattern).select(
        F.get(parts, 0).alias(names[0]), F.get(parts, 1).alias(names[1])
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str,
    header: bool = False,
    null_value: str | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Headerless (by default) delimited files typed to ``schema``.

    All fields are read as text and then cast with ``try_cast``, so a bad
    value becomes NULL without hiding the rest of its row. ``file_pattern``
    keeps only the files of a folder whose names match.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    reader = spark.read.schema(as_text).option("sep", sep).option("header", header)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return _typed(reader.csv(path), schema)


def load(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Reads input table ``name`` from ``root`` with its declared schema."""
    return read_table(spark, table_path(root, name, fmt), name, fmt)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Reads input table ``name`` from ``path`` (a file, folder or glob)
    with its declared schema.

    Parquet files must store the declared types or narrower ones Spark
    widens on read (INT for BIGINT); text exports (``fmt='text'``) are read
    as text and cast with ``try_cast``, so any value may be dirty.
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        # The declared schema spares Spark a schema-inference job per read.
        return _typed(spark.read.schema(schema).parquet(path), schema)
    if fmt != "text":
        raise ValueError(f"unknown table format {fmt!r}")
    kind, sep = TABLE_FORMATS[name]
    if kind == "lines":
        return read_lines(spark, path)
    if kind == "key_value":
        names = tuple(f.name for f in schema.fields)
        return read_key_value(spark, path, sep, names)
    return read_delimited(spark, path, schema, sep)
