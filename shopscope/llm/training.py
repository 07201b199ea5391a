"""Labelled documents for the classifiers: what is held out, and a bounded sample of the rest."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.llm.pairs import small_side


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their id, is never learnt from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def balanced_sample(labelled: DataFrame, label: str, most: int, by: str = "doc_id") -> DataFrame:
    """About ``most`` rows of ``labelled``, as many of each label as there are, by a hash of ``by``.

    The bound holds for the fit only. Every label has at least one row, so with more
    than ``most`` labels there are as many rows as labels. Null labels are left out.
    """
    spot = F.xxhash64(F.lit(11), by)
    counts = small_side(labelled.filter(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias("_count"), F.min(spot).alias("_first")))
    share = F.lit(most / max(1, counts.count())) / F.col("_count")
    last = F.when(share >= 1, F.lit(2**63 - 1)).otherwise(((share * 2 - 1) * 2.0**63).cast("long"))
    return labelled.join(counts, label).filter((spot <= last) | (spot == F.col("_first"))).select(*labelled.columns)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


class Adam:
    """Stochastic gradient descent with a step size for each weight."""

    def __init__(self, weights: list[np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean, self.square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for w, g, m, s in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(s / (1 - 0.999**self.steps)) + 1e-8)
