"""Word and prefix counts over lines of text.

Words are extracted with a regular expression inside the JVM, exploded and
counted with a partial aggregate, so each task ships at most one row per
distinct prefix or word it saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import ascii_prefixes, ascii_words, letter_words
from marketlens.functions.text import ascii_lower
from marketlens.operators import ranked_top
from marketlens.plans.common import Tables, work_dir
from marketlens.sources.sinks import write_lines
from marketlens.sources.tables import read_lines


def prefix_count(lines: DataFrame, text_col: str = "value", prefix_len: int = 3) -> DataFrame:
    """Occurrences of ASCII words of at least ``prefix_len`` letters, counted
    by their first ``prefix_len`` letters, lower-cased."""
    prefixes = lines.select(F.explode(ascii_prefixes(F.col(text_col), prefix_len)).alias("p"))
    return prefixes.groupBy(ascii_lower(F.col("p")).alias("prefix")).agg(F.count(F.lit(1)).alias("cnt"))


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences of every ASCII word, lower-cased."""
    words = lines.select(F.explode(ascii_words(F.col(text_col))).alias("w"))
    return words.groupBy(ascii_lower(F.col("w")).alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def prefix_count_unicode(lines: DataFrame, text_col: str = "value", prefix_len: int = 3) -> DataFrame:
    """Prefix counts where a word is a run of letters of any alphabet,
    lower-cased by the Unicode mapping before its length is taken."""
    words = lines.select(F.explode(letter_words(F.col(text_col))).alias("w")).select(
        F.lower(F.col("w")).alias("w")
    )
    kept = words.where(F.length("w") >= prefix_len)
    return kept.groupBy(F.substring("w", 1, prefix_len).alias("prefix")).agg(F.count(F.lit(1)).alias("cnt"))


def prefix_top(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent prefixes (ties by prefix) with their rank."""
    return ranked_top(counts, k, [F.col("cnt").desc(), F.col("prefix").asc()])


def parse_prefix_lines(lines: DataFrame) -> DataFrame:
    """Reads ``prefix-cnt`` lines back into (prefix, cnt)."""
    parts = F.split(F.col("value"), "-", 2)
    return lines.select(F.get(parts, 0).alias("prefix"), F.get(parts, 1).cast("long").alias("cnt"))


# Job entry points: read the book text from ``tables_dir``.


def prefix_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts prefixes, writes unquoted ``prefix-cnt`` lines to ``out_dir``
    and returns the stored counts."""
    out = out_dir or work_dir(spark, "prefix_count")
    write_lines(prefix_count(Tables(spark, tables_dir)["corpus"]), out, "-")
    return parse_prefix_lines(read_lines(spark, out))


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word of the book text."""
    return word_count(Tables(spark, tables_dir)["corpus"])


def prefix_count_unicode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefix counts over words of any alphabet."""
    return prefix_count_unicode(Tables(spark, tables_dir)["corpus"])


def prefix_top_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most frequent prefixes of the book text."""
    return prefix_top(prefix_count(Tables(spark, tables_dir)["corpus"]), k)
