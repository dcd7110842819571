"""Severity of toxic language by cumulative-link ordinal regression.

A text's features are its distinct words and their beginnings, so inflected
forms of a rude word share weights. One weight per feature serves all grades:
a text's sum of weights is compared with one threshold per step between
grades, and P(grade > k) = sigmoid(sum - threshold k).

Labels that only say "toxic or not" are spread over grades first: a toxic
text is severe if it has more telling features than the median toxic text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.samples import Ascent, labelled_sample
from touchline.llm.words import batch, raw_texts, small_batches

#: Labelled texts of each class that a model is fitted on at most.
PER_CLASS = 3_000
BEGINNINGS = (4, 5, 6, 7)
OUTER = " \"'.,;:!?()[]{}<>*_-#$%&|"


class OrdinalModel(NamedTuple):
    """Weights by feature, and the thresholds between neighbouring grades in ascending order."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def expected(self, score: np.ndarray) -> np.ndarray:
        """Expected grade for sums of weights."""
        return sigmoid(score[:, None] - self.thresholds).sum(axis=1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def word_features(word: bytes) -> list[int]:
    """Hashes of a word and of its beginnings, in lower case and without outer punctuation."""
    core = word.decode(errors="replace").lower().strip(OUTER)
    if not core:
        return []
    starts = [core[:size] + "-" for size in BEGINNINGS if len(core) >= size]
    return [xxhash.xxh3_64_intdigest(form) >> 1 for form in (core, *starts)]


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        sets = [
            list({f for word in set(text.split()) for f in word_features(word)}) for text in raw_texts(part.column("text"))
        ]
        yield pa.RecordBatch.from_arrays(
            [part.column("label"), pa.array(sets, pa.list_(pa.int64()))], names=["label", "features"]
        )


def telling_features(rows: list[np.ndarray], toxic: np.ndarray, least: int = 5) -> np.ndarray:
    """Features that mark toxic texts: in ``least`` of them or more, and ten times as frequent as elsewhere."""
    inside, n_in = np.unique(np.concatenate([r for r, t in zip(rows, toxic) if t] or [[]]), return_counts=True)
    outside, n_out = np.unique(np.concatenate([r for r, t in zip(rows, toxic) if not t] or [[]]), return_counts=True)
    elsewhere = np.zeros(len(inside))
    _, a, b = np.intersect1d(inside, outside, assume_unique=True, return_indices=True)
    elsewhere[a] = n_out[b]
    share_in = n_in / max(toxic.sum(), 1)
    share_out = (elsewhere + 1) / max((~toxic).sum(), 1)
    return inside[(n_in >= least) & (share_in >= 10 * share_out)].astype(np.int64)


def fit(rows: list[np.ndarray], toxic: np.ndarray, steps: int = 1000, penalty: float = 1e-5) -> OrdinalModel:
    """Fit three grades (none, mild, severe) by gradient descent on the mean log-likelihood."""
    names = telling_features(rows, toxic)
    if not len(names):
        return OrdinalModel({}, np.array([4.0, 5.0]))
    own = [np.searchsorted(names, np.intersect1d(r, names)) for r in rows]
    count = np.array([len(o) for o in own])
    grade = np.where(toxic, 1 + (count > np.median(count[toxic])), 0)
    doc, feature = np.repeat(np.arange(len(rows)), count), np.concatenate(own)
    balance = np.where(toxic, 0.5 / toxic.sum(), 0.5 / max((~toxic).sum(), 1))

    weights, cuts = np.zeros(len(names)), np.array([0.0, 1.0])
    ascend = Ascent(len(names) + 2)
    for _ in range(steps):
        score = np.bincount(doc, weights[feature], len(rows))
        above = sigmoid(score[:, None] - cuts)  # P(grade > k)
        full = np.column_stack([np.ones(len(rows)), above, np.zeros(len(rows))])
        slope = full * (1 - full)
        at = np.arange(len(rows))
        chance = np.maximum(full[at, grade] - full[at, grade + 1], 1e-9)
        pull = balance * (slope[at, grade] - slope[at, grade + 1]) / chance
        to_weights = np.bincount(feature, pull[doc], len(names)) - penalty * weights
        to_cuts = np.array(
            [np.sum(balance * slope[:, k] * ((grade == k - 1) * 1.0 - (grade == k)) / chance) for k in (1, 2)]
        )
        move = ascend.step(np.append(to_weights, to_cuts))
        weights, cuts = weights + move[:-2], cuts + move[-2:]
        cuts[1] = max(cuts[1], cuts[0] + 0.1)
    return OrdinalModel(dict(zip(names.tolist(), weights.tolist())), cuts)


def fit_model(
    docs: DataFrame, labels: DataFrame, *, label: str = "toxic", per_class: int = PER_CLASS, id_col: str = "doc_id", text_col: str = "text"
) -> OrdinalModel:
    """Fit on at most ``per_class`` labelled texts of each class; only their feature hashes reach the driver."""
    small_batches(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, per_class, id_col, text_col)
    rows = sample.select("label", "text").mapInArrow(_featured, "label int, features array<long>").toArrow()
    features = [np.asarray(f.values) if len(f) else np.empty(0, np.int64) for f in rows.column("features")]
    return fit(features, rows.column("label").to_numpy() == 1)


_SCORED = pa.schema([("id", pa.int64()), ("severity", pa.float64()), ("p_toxic", pa.float64())])


def _score(batches: Iterator[pa.RecordBatch], model: OrdinalModel) -> Iterator[pa.RecordBatch]:
    class Telling(dict):
        def __missing__(self, word: bytes) -> tuple:
            found = self[word] = tuple(f for f in word_features(word) if f in model.weights)
            return found

    telling = Telling()
    for part in batches:
        if len(telling) > 400_000:
            telling.clear()
        score = []
        for text in raw_texts(part.column(1)):
            found = {f for own in filter(None, map(telling.__getitem__, set(text.split()))) for f in own}
            score.append(sum(model.weights[f] for f in found))
        score = np.array(score, np.float64)
        p_toxic = sigmoid(score - model.thresholds[0])
        yield batch({"id": part.column(0), "severity": model.expected(score), "p_toxic": p_toxic}, _SCORED)


def toxic_severity(docs: DataFrame, model: OrdinalModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Severity of every document's whole text.

    Returns ``id_col``, ``severity`` (expected grade, 0 to 2), ``p_toxic``
    (chance of any grade above 0) and ``toxic`` (that chance is at least one
    half). A null or empty text has no features and gets the lowest severity.
    Null and repeated ids are returned like any other; other columns are
    ignored. No shuffle.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scored = texts.mapInArrow(lambda part: _score(part, model), "id long, severity double, p_toxic double")
    return scored.withColumn("toxic", F.col("p_toxic") >= 0.5).withColumnRenamed("id", id_col)
