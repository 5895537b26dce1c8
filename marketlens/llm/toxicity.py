"""Toxic text found by a factorization machine over hashed terms.

Every distinct word of a text, and its beginnings (stems shared by inflected
forms), are hashed to one of a fixed number of terms. The model has
a weight per term and a short vector per term; the dot product of two terms'
vectors is the weight of their pair, so that an insult beside the mention of
a group can score higher than the sum of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.hashing import word_hashes
from marketlens.llm.labels import held_out, labelled_sample

TERMS = 1 << 18
#: Lengths in bytes of the word beginnings that count as terms of their own.
STEMS = (4, 5, 6)


def terms(text: str | None) -> np.ndarray:
    """The terms of a text, repeats included; none for an empty text."""
    return (word_hashes(text, STEMS) >> np.uint64(65 - TERMS.bit_length())).astype(np.int32)


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        """The probability that a text with these terms is toxic."""
        found = np.unique(found[self.weights[found] != 0])
        vectors = self.factors[found].astype(np.float64)
        pairs = 0.5 * ((vectors.sum(axis=0) ** 2).sum() - (vectors**2).sum())
        z = self.bias + self.weights[found].sum(dtype=np.float64) + pairs
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _evidence(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """For each term, twice the log-likelihood ratio of its occurrence in toxic
    and other rows against one rate for both."""
    index, sizes = np.concatenate(rows), [len(r) for r in rows]
    seen = np.bincount(index, minlength=TERMS).astype(float)
    hit = np.bincount(index, np.repeat(toxic, sizes), TERMS)
    n, t = len(rows), toxic.sum()

    def part(count: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return count * np.log(np.maximum(count, 1e-9) / np.maximum(expected, 1e-9))

    cells = part(hit, seen * t / n) + part(seen - hit, seen * (n - t) / n)
    return 2 * (cells + part(t - hit, (n - seen) * t / n) + part(n - t - seen + hit, (n - seen) * (n - t) / n))


def fit(
    rows: list[np.ndarray],
    toxic: np.ndarray,
    width: int = 4,
    passes: int = 60,
    batch: int = 512,
    rate: float = 0.1,
    penalty: float = 1e-4,
    evidence: float = 15.0,
) -> FactorizationMachine:
    """Logistic loss minimised by AdaGrad over mini-batches, repeatably.

    ``rows`` has each text's distinct terms. Terms that occur in toxic and other rows about as often as chance has it
    are left out: those whose log-likelihood ratio is below ``evidence``. This
    keeps the many rare words of a long text from adding up. Without rows
    nothing is known to be toxic, and the model gives about 0 for every text.
    """
    model = FactorizationMachine(-30.0, np.zeros(TERMS, np.float32), np.zeros((TERMS, width), np.float32))
    if not rows:
        return model
    used = np.flatnonzero(_evidence(rows, toxic) >= evidence)
    place = np.full(TERMS, -1)
    place[used] = np.arange(len(used))
    rows = [p[p >= 0] for p in (place[r] for r in rows)]
    random = np.random.default_rng(7)
    share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    bias, w = float(np.log(share / (1 - share))), np.zeros(len(used))
    v = random.normal(0, 0.01, (len(used), width))
    sum_w, sum_v = np.full(len(used), 1e-6), np.full((len(used), width), 1e-6)
    for _ in range(passes):
        order = random.permutation(len(rows))
        for k in range(0, len(order), batch):
            chosen = order[k : k + batch]
            index = np.concatenate([rows[i] for i in chosen])
            row = np.repeat(np.arange(len(chosen)), [len(rows[i]) for i in chosen])
            vectors = v[index]
            total = np.stack([np.bincount(row, vectors[:, f], len(chosen)) for f in range(width)], axis=1)
            squares = np.bincount(row, (vectors**2).sum(axis=1), len(chosen))
            z = bias + np.bincount(row, w[index], len(chosen)) + 0.5 * ((total**2).sum(axis=1) - squares)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic[chosen]) / len(chosen)
            bias -= rate * error.sum()
            step = np.bincount(index, error[row], len(used)) + penalty * w
            sum_w += step**2
            w -= rate * step / np.sqrt(sum_w)
            pull = error[row, None] * (total[row] - vectors)
            for f in range(width):
                step = np.bincount(index, pull[:, f], len(used)) + penalty * v[:, f]
                sum_v[:, f] += step**2
                v[:, f] -= 0.2 * rate * step / np.sqrt(sum_v[:, f])
    model.bias = bias
    model.weights[used], model.factors[used] = w, v
    return model


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 20_000,
) -> FactorizationMachine:
    """Fits the model on at most ``max_rows`` labelled documents, none of them held out."""
    picked = labelled_sample(labels, id_col, label_col, max_rows)

    @F.arrow_udf("array<int>")
    def terms_of(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(terms(t.as_py())) for t in texts], pa.list_(pa.int32()))

    found = docs.join(F.broadcast(picked), F.col(id_col) == F.col("__labelled"))
    sample = found.select("__labelled", "__label", terms_of(F.col(text_col)).alias("__terms")).toArrow()
    # Rows come in any order; the fit must not depend on it.
    sample = sample.sort_by("__labelled")
    rows = [np.asarray(r.values, np.int32) for r in sample["__terms"]]
    return fit(rows, sample["__label"].to_numpy().astype(float))


def toxicity(model: FactorizationMachine, text: Column) -> Column:
    """Column of scores from 0 to 1; null texts score as empty ones."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(terms(t.as_py())) for t in texts], pa.float64())

    return scores(text)


def score_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """One row per document: ``id_col``, held_out, score and predicted (1 from
    ``threshold`` on). Rows that repeat are scored alike; an empty table gives
    an empty result. Without labels no document is toxic."""
    score = toxicity(train(docs, labels, id_col, text_col), F.col(text_col))
    scored = docs.select(F.col(id_col), held_out(id_col).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; without labels all stay."""
    return docs.where(toxicity(train(docs, labels, id_col, text_col), F.col(text_col)) < threshold)
