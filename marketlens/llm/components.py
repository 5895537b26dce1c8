"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.lineage import cut_lineage


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links, whatever their order."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node that has a link; ``root`` is the smallest
    node that can be reached from it.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours. The number
    of passes grows with the logarithm of the longest path. Each pass is
    written to the checkpoint folder, so a lost executor repeats one pass.
    Links with a null end and links of a node to itself are left out.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    edges = cut_lineage(edges.distinct())
    before = _fingerprint(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.distinct()
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(smallest, "node").where("root != least")
        edges = small.select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = cut_lineage(edges.union(smallest.select("node", F.col("least").alias("root"))).distinct())
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges
