"""The text operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    byte_pairs,
    curriculum,
    decontamination,
    exact_dedup,
    html_text,
    importance,
    lm_scores,
    pii,
    simhash,
    token_counts,
    toxicity,
)
from marketlens.llm.tables import table


def _ranks() -> dict[bytes, int]:
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every document, with the digest of its text."""
    digest = F.sha2(exact_dedup.normalized("text"), 256)
    return exact_dedup.copy_groups(table(spark, folder, "documents"), carry={"text_sha256": digest})


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and component of near copies."""
    found = simhash.near_copies(table(spark, folder, "documents"), shingle=3, max_bits=2)
    hexadecimal = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.select("doc_id", hexadecimal.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of all sources takes, and when."""
    docs = table(spark, folder, "documents")
    return curriculum.mix_plan(docs, curriculum.ranked_schedule(docs))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity."""
    return toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and the place."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def tokens_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, under the vocabulary in TOKENIZER_DIR."""
    return token_counts.section_tokens(table(spark, folder, "documents"), _ranks())


def tokens_and_back(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of the tokens and of what
    they decode to, under the vocabulary in TOKENIZER_DIR."""
    ranks = _ranks()
    docs = table(spark, folder, "documents").select("doc_id", byte_pairs.encoded(F.col("text"), ranks).alias("tokens"))
    docs = docs.withColumn("decoded", byte_pairs.decoded(F.col("tokens"), ranks))
    return docs.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_losses(spark: SparkSession, folder: str) -> DataFrame:
    """How close every document is to those labelled as good."""
    return lm_scores.cross_entropy_difference(table(spark, folder, "documents"), table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of what the patterns
    find, and all spans as text."""
    found = table(spark, folder, "documents").select("doc_id", pii.find_private(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda s: s["kind"] == kind)

    every = F.concat("found.base", "found.added")
    ordered = F.flatten(F.array(*[F.array_sort(of_kind(every, kind)) for kind in pii.KINDS]))
    return found.select(
        "doc_id",
        *[F.size(of_kind(F.col("found.base"), kind)).cast("long").alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(listed(F.col("found.base")), 256).alias("base_sha256"),
        listed(ordered).alias("spans"),
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight under the benchmark, and the rank of those drawn."""
    return importance.importance_sample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
