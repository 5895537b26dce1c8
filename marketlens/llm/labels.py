"""A bounded sample of labelled rows, to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str) -> Column:
    """Whether a row's label is kept from training: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows (__labelled, __label), picked by a hash of their id.

    Held-out ids are never among them. An id labelled twice gets its larger
    label; null labels and ids are ignored.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & ~held_out(id_col))
    known = known.groupBy(F.col(id_col).alias("__labelled")).agg(F.max(label_col).alias("__label"))
    share = min(1.0, max_rows / max(1, known.count()))
    # In steps so fine that some rows are picked from any number.
    picked = known.where(F.pmod(F.xxhash64("__labelled"), F.lit(1 << 52)) < int(share * (1 << 52)))
    # Ordered, so that each run gets the same rows.
    return picked.orderBy("__labelled").limit(max_rows)
