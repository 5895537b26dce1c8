"""Tokens of each section of a document, counted from one encoding of the whole.

Encoding sections one by one gives other tokens than the text has in
training. Here the whole text is encoded once, each token's span is joined to
the spans of the sections, and a token that crosses a boundary counts for the
section that holds most of its bytes, of equals the earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.byte_pairs import Codec


def allocate(ends: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Tokens per section. Token k spans bytes ends[k-1] to ends[k], section k
    borders[k-1] to borders[k]; both start at 0 and end together."""
    starts = np.concatenate([[0], ends[:-1]])
    first = np.searchsorted(borders, starts, side="right")
    last = np.searchsorted(borders, ends - 1, side="right")
    for k in np.flatnonzero(last > first):
        cuts = np.concatenate([[starts[k]], borders[first[k] : last[k]], [ends[k]]])
        first[k] += int(np.argmax(np.diff(cuts)))
    return np.bincount(first, minlength=len(borders))


def section_tokens(
    docs: DataFrame,
    ranks: dict[bytes, int],
    id_col: str = "doc_id",
    text_col: str = "text",
    separator: str = "\n",
) -> DataFrame:
    """One row per section of a document: ``id_col``, section (from 0), start
    and end (characters, end exclusive), tokens.

    A section ends with ``separator``, which belongs to it. The tokens of a
    document's sections add up to those of the whole text. Null and empty
    texts have one empty section without tokens; rows that repeat are counted
    each.
    """
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    fields = [("section", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("tokens", pa.int32())]

    @F.arrow_udf("array<struct<section: int, start: int, end: int, tokens: int>>")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks)
        for texts in batches:
            offsets, columns = [0], [[], [], [], []]
            for text in texts:
                whole = text.as_py() or ""
                parts = [p + separator for p in whole.split(separator)]
                parts[-1] = parts[-1][: -len(separator)]
                if len(parts) > 1 and not parts[-1]:
                    parts.pop()
                tokens = np.zeros(len(parts), np.int64)
                if whole:
                    ends = np.cumsum(lengths[codec.encode(whole)])
                    tokens = allocate(ends, np.cumsum([len(p.encode()) for p in parts]))
                last = np.cumsum([len(p) for p in parts])
                for column, values in zip(columns, (np.arange(len(parts)), last - [len(p) for p in parts], last, tokens)):
                    column.append(values)
                offsets.append(offsets[-1] + len(parts))
            values = [pa.array(np.concatenate(c) if c else [], kind) for c, (_, kind) in zip(columns, fields)]
            rows = pa.StructArray.from_arrays(values, fields=[pa.field(*f) for f in fields])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    return docs.select(F.col(id_col), F.explode(counts(F.col(text_col))).alias("__s")).select(id_col, "__s.*")
