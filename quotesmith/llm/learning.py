"""Gradient descent for the small numpy models of this subpackage."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Adam:
    """Updates a list of parameter arrays in place from their gradients."""

    def __init__(self, parameters: list[np.ndarray], rate: float = 0.01):
        self.parameters, self.rate, self.step = parameters, rate, 0
        self.mean = [np.zeros_like(p) for p in parameters]
        self.square = [np.zeros_like(p) for p in parameters]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for p, g, m, s in zip(self.parameters, gradients, self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(s / (1 - 0.999**self.step)) + 1e-8)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def picked_labels(labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows (doc_id, quality), picked by a hash of the id: few enough to send to every task.

    Null and conflicting labels are left out.  Ids are thinned out by their hash before they are ordered, so the one
    task that cuts the list gets little more than ``most`` rows from a table of any size.
    """
    known = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"), F.max("quality").alias("highest"))
             .where("quality = highest").select("doc_id", "quality"))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < hash_limit(known.count(), most, 1 << 30)).orderBy(F.xxhash64("doc_id")).limit(most)


def hash_limit(rows: int, most: int, values: int) -> int:
    """Below which of ``values`` equally likely hashes about ``most`` of the rows lie, with a quarter to spare."""
    return min(values, values * 5 * most // (4 * max(rows, 1)))
