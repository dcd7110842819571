"""Bounded samples of labelled texts, and steps of gradient ascent, for fitting models."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, label, text)`` of at most ``per_class`` documents with label 0 and as many with label 1.

    The choice depends on a hash of the id alone, so it is spread over the
    whole table and repeatable. The chosen labels are few enough, by that
    bound, to be sent to every executor.
    """
    chosen = [
        labels.where(F.col(label) == value)
        .select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(per_class)
        for value in (0, 1)
    ]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(reduce(DataFrame.union, chosen)), "id").select("id", "label", "text")


class Ascent:
    """Steps towards a maximum, sized per parameter by running means of its gradient (Adam)."""

    def __init__(self, size: int, rate: float = 0.05):
        self.mean, self.square, self.rate, self.count = np.zeros(size), np.zeros(size), rate, 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.count += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient**2 - self.square)
        mean, square = self.mean / (1 - 0.9**self.count), self.square / (1 - 0.999**self.count)
        return self.rate * mean / (np.sqrt(square) + 1e-12)
