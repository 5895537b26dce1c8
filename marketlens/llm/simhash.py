"""Near copies by SimHash fingerprints that differ in few bits.

A fingerprint is embedded as the bit counts of its 32 two-bit segments. The
Manhattan distance between two such vectors is never more than the number of
differing bits, so fingerprints within that distance lie in the same or in
neighbouring cells of a grid over the counts. The segments are split into
bands, few enough rows each: of two fingerprints that differ in at most
``max_bits`` bits, one band differs by at most one, so each fingerprint looks
only at its own cell and the cells one step up. Candidates are then compared
bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.tables import text_or_empty
from marketlens.operators.lineage import cut_lineage

_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats counted.

    A-Z are lower-cased, words are split at white space, a text of fewer
    words is one shingle, and a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    firsts, lasts = starts[: len(words) - width + 1], ends[width - 1 :]
    set_bits = np.zeros(64, np.int64)
    for k in range(0, len(firsts), _BLOCK):
        spans = zip(firsts[k : k + _BLOCK].tolist(), lasts[k : k + _BLOCK].tolist())
        hashes = np.array([xxh64_intdigest(joined[i:j], 42) for i, j in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(firsts), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """Column of :func:`text_fingerprint`."""

    @F.arrow_udf("long")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return of_texts(text)


def _band_masks(bands: int) -> list[int]:
    edges = [round(_SEGMENTS * k / bands) for k in range(bands + 1)]
    return [(1 << 2 * b) - (1 << 2 * a) for a, b in zip(edges, edges[1:])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _cells(counts: Column, bands: int, steps: bool) -> Column:
    """Per band the fingerprint's own cell and, with ``steps``, those one step up."""
    found = []
    for band, mask in enumerate(_band_masks(bands)):
        own = counts.bitwiseAND(_signed(mask))
        found.append(F.struct(F.lit(band).alias("band"), own.alias("cell"), F.lit(False).alias("step")))
        for segment in range(_SEGMENTS) if steps else ():
            if mask >> 2 * segment & 1:
                # A segment that already counts two bits has no cell above it.
                full = counts.bitwiseAND(_signed(2 << 2 * segment)) != 0
                up = F.struct(
                    F.lit(band).alias("band"),
                    own.bitwiseXOR(F.when(counts.bitwiseAND(_signed(1 << 2 * segment)) == 0, F.lit(_signed(1 << 2 * segment)))
                                   .otherwise(F.lit(_signed(3 << 2 * segment)))).alias("cell"),
                    F.lit(True).alias("step"),
                )
                found.append(F.when(~full, up))
    return F.explode(F.filter(F.array(*found), lambda c: c.isNotNull()))


def fingerprint_links(prints: DataFrame, max_bits: int = 2, crowded: int = 1_000) -> DataFrame:
    """Links (x, y) that join every two of the distinct fingerprints in column
    ``print`` that differ in at most ``max_bits`` (1 or 2) bits, directly or
    through others that do.

    A cell of more than ``crowded`` fingerprints is not compared pair by
    pair: its members, and those one step from it, are grouped under every
    value one bit away from them. Two fingerprints in such a group differ in
    at most two bits, and any two that do share a group, so linking each
    member to the group's least loses nothing.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    bands = max_bits // 2 + 1
    upper = F.shiftrightunsigned("print", 1)
    two, one = F.col("print").bitwiseAND(upper), F.col("print").bitwiseXOR(upper)
    counts = F.shiftleft(two.bitwiseAND(_LOW_BITS), 1).bitwiseOR(one.bitwiseAND(_LOW_BITS))
    prints = prints.select("print", counts.alias("counts"))
    members = prints.select("print", _cells(F.col("counts"), bands, steps=False).alias("c")).select(
        "print", "c.band", "c.cell"
    )
    sizes = members.groupBy("band", "cell").agg(F.count(F.lit(1)).alias("size"))
    looks = prints.select("print", _cells(F.col("counts"), bands, steps=True).alias("c")).select(
        "print", "c.band", "c.cell", "c.step"
    )
    # Most cells one step up are empty, and most own cells hold one fingerprint.
    looks = cut_lineage(looks.join(sizes, ["band", "cell"]).where("step or size > 1"))

    x, y = F.col("x"), F.col("y")
    differing = F.bit_count(x.bitwiseXOR(y))
    links = (
        looks.where(F.col("size") <= crowded)
        .withColumnRenamed("print", "x")
        .join(members.withColumnRenamed("print", "y"), ["band", "cell"])
        .where((F.col("step") | (x < y)) & (differing <= max_bits))
        .select("x", "y")
    )
    flips = F.array(F.col("x"), *[F.col("x").bitwiseXOR(_signed(1 << k)) for k in range(64)])
    near = looks.where(F.col("size") > crowded).select(F.col("print").alias("x")).distinct()
    near = near.select("x", F.explode(flips).alias("centre"))
    if max_bits == 1:
        least = prints.select(F.col("print").alias("centre"), F.col("print").alias("y"))
    else:
        least = near.groupBy("centre").agg(F.min("x").alias("y"))
    return links.union(near.join(least, "centre").where(x != y).select("x", "y"))


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_bits: int = 2,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per document: ``id_col``, print (signed 64-bit fingerprint),
    component_id, the smallest id among the documents that can be reached
    over links of at most ``max_bits`` differing bits, and component, the
    least fingerprint among them; then the columns that ``carry`` names.

    Null and empty texts have fingerprint 0 and are linked like any other.
    A null id is a component's id only where no other is there; rows that
    repeat an id are rows of their own. An empty table gives an empty result.
    """
    carried = [column.alias(f"carried_{name}") for name, column in (carry or {}).items()]
    prints = cut_lineage(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("print"), *carried)
    )
    distinct = cut_lineage(prints.groupBy("print").agg(F.min("id").alias("least_id")))
    roots = connected_components(fingerprint_links(distinct, max_bits), "x", "y")
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least_id", F.coalesce("root", "print").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = rooted.join(least, "root").select("print", "component_id", F.col("root").alias("component"))
    return prints.join(classes, "print").select(
        F.col("id").alias(id_col), "print", "component_id", "component",
        *[F.col(f"carried_{name}").alias(name) for name in carry or {}],
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of every component of near copies: the one
    with the smallest id (one of its texts where the id repeats)."""
    digest = F.xxhash64(text_or_empty(text_col))
    found = near_copies(docs, id_col, text_col, carry={"digest": digest})
    first = found.where(F.col(id_col).eqNullSafe(F.col("component_id")))
    kept = first.groupBy("component").agg(F.min("component_id").alias("__kept_id"), F.min("digest").alias("__kept_digest"))
    marked = docs.withColumn("__digest", digest)
    same = F.col(id_col).eqNullSafe(F.col("__kept_id")) & (F.col("__digest") == F.col("__kept_digest"))
    stay = marked.join(kept, same, "left_semi")
    return stay.dropDuplicates([id_col, "__digest"]).drop("__digest")
