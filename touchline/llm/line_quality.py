"""Document quality from its lines, by a linear-chain conditional random field.

Every line is good or bad. A line's features describe its characters and
words and those of the lines before and after it; neighbouring labels depend
on each other. Forward and backward sums give each line's chance of being
good, and the mean of these chances, weighted by line length, is the
document's quality. A last logistic step, fitted on the same texts, turns
that mean into the chance that a document is labelled good.

Only documents are labelled, so in training each line carries its document's
label.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.samples import labelled_sample
from touchline.llm.words import batch, raw_texts, small_batches

#: Labelled texts of each class that a model is fitted on at most.
PER_CLASS = 2_000
#: Padded lines held at a time.
BLOCK_LINES = 200_000

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
SYMBOLS = b"#*$%&|<>"
N_OWN = 8


class LineModel(NamedTuple):
    weights: np.ndarray  # pull of each feature towards "good"
    steps: np.ndarray  # 2 x 2: score of a label after another
    scale: np.ndarray  # slope and offset of the last logistic step


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line with its neighbours' (lines x features), and the lines' lengths."""
    rows, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        size = len(line)
        words = line.split()
        letters = size - len(line.translate(None, LETTERS))
        upper = size - len(line.translate(None, UPPER))
        symbols = size - len(line.translate(None, SYMBOLS))
        n = max(len(words), 1)
        rows.append(
            (
                min(1.0, upper / max(letters, 1)),
                min(1.0, 5 * symbols / max(size, 1)),
                min(1.0, line.count(b"!") / n),
                1 - letters / size if size else 0.0,
                1 - len(set(words)) / n if words else 0.0,
                float(bool(words) and line in seen),
                min(1.0, size / n / 20),
                min(1.0, n / 50),
            )
        )
        seen.add(line)
        sizes.append(size)
    own = np.array(rows)
    edge = np.zeros((1, N_OWN))
    return np.hstack([np.ones((len(own), 1)), own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]), np.array(sizes)


def marginals(pull: np.ndarray, steps: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of "good" for every line, and expected label steps summed over all texts.

    ``pull`` (texts x lines) holds each line's score for "good", padded to the
    longest text; texts are worked on side by side, line by line.
    """
    texts, longest = pull.shape
    own = np.stack([np.zeros_like(pull), pull], axis=2)
    ahead, behind = np.zeros_like(own), np.zeros_like(own)
    ahead[:, 0] = own[:, 0]
    for t in range(1, longest):
        ahead[:, t] = own[:, t] + np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1])
    for t in range(longest - 2, -1, -1):
        after = behind[:, t + 1] + own[:, t + 1]
        carried = np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1])
        behind[:, t] = np.where((t + 1 < lengths)[:, None], carried, 0.0)
    joint = ahead + behind
    good = 0.5 * (1 + np.tanh(0.5 * (joint[..., 1] - joint[..., 0])))
    inside = np.arange(1, longest) < lengths[:, None]
    total = np.logaddexp(joint[:, 0, 0], joint[:, 0, 1])
    expected = np.zeros((2, 2))
    for a in (0, 1):
        for b in (0, 1):
            at = ahead[:, :-1, a] + steps[a, b] + own[:, 1:, b] + behind[:, 1:, b] - total[:, None]
            expected[a, b] = np.exp(at[inside]).sum()
    return good, expected


def blocks(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Groups of texts of similar length, so that little of a block is padding."""
    order = np.argsort(lengths, kind="stable")
    start = 0
    for end in range(1, len(order) + 1):
        if end == len(order) or (end - start + 1) * lengths[order[end]] > BLOCK_LINES:
            yield order[start:end]
            start = end


def padded(values: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(values), max(map(len, values))))
    for row, own in zip(out, values):
        row[: len(own)] = own
    return out


def good_shares(model: LineModel, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Length-weighted mean chance of "good" over each text's lines."""
    lengths = np.array([len(sizes) for _, sizes in texts])
    share = np.zeros(len(texts))
    for block in blocks(lengths):
        good, _ = marginals(padded([texts[k][0] @ model.weights for k in block]), model.steps, lengths[block])
        weight = padded([texts[k][1] + 1.0 for k in block])
        share[block] = (good * weight).sum(axis=1) / weight.sum(axis=1)
    return share


def calibrated(scale: np.ndarray, share: np.ndarray) -> np.ndarray:
    odds = np.log((share + 0.001) / (1.001 - share))
    return 0.5 * (1 + np.tanh(0.5 * (scale[0] * odds + scale[1])))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray, rounds: int = 120, penalty: float = 0.02) -> LineModel:
    """Gradient ascent on the mean log-likelihood of the label sequences; both classes weigh the same."""
    lengths = np.array([len(sizes) for _, sizes in texts])
    groups = [g[label[g] == value] for g in blocks(lengths) for value in (0, 1)]
    groups = [(g, np.vstack([texts[k][0] for k in g]), label[g[0]]) for g in groups if len(g)]
    lines = np.maximum([lengths[label == value].sum() for value in (0, 1)], 1)
    weights, steps = np.zeros(1 + 3 * N_OWN), np.zeros((2, 2))
    speed_w, speed_s = np.full(len(weights), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        to_w, to_s = -penalty * weights, -penalty * steps
        for group, features, value in groups:
            long = lengths[group]
            inside = np.arange(long.max()) < long[:, None]
            pull = np.zeros(inside.shape)
            pull[inside] = features @ weights
            good, expected = marginals(pull, steps, long)
            to_w = to_w + features.T @ (value - good[inside]) / lines[value]
            seen = np.zeros((2, 2))
            seen[value, value] = (long - 1).sum()
            to_s = to_s + (seen - expected) / lines[value]
        speed_w += to_w**2
        speed_s += to_s**2
        weights = weights + 0.3 * to_w / np.sqrt(speed_w)
        steps = steps + 0.3 * to_s / np.sqrt(speed_s)
    share = good_shares(LineModel(weights, steps, np.zeros(2)), texts)
    odds = np.column_stack([np.log((share + 0.001) / (1.001 - share)), np.ones(len(share))])
    scale = np.array([1.0, 0.0])
    for _ in range(50):  # Newton steps with a small ridge
        p = 0.5 * (1 + np.tanh(0.5 * odds @ scale))
        bend = (odds * (p * (1 - p) + 1e-6)[:, None]).T @ odds + 0.1 * np.eye(2)
        scale = scale + np.linalg.solve(bend, odds.T @ (label - p) - 0.1 * (scale - [1.0, 0.0]))
    return LineModel(weights, steps, scale)


_LINES = pa.schema([("label", pa.int32()), ("features", pa.binary()), ("sizes", pa.binary())])


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        found = [line_features(text) for text in raw_texts(part.column("text"))]
        columns = {
            "label": part.column("label"),
            "features": [f.astype(np.float32).tobytes() for f, _ in found],
            "sizes": [s.astype(np.int64).tobytes() for _, s in found],
        }
        yield batch(columns, _LINES)


def fit_model(
    docs: DataFrame, labels: DataFrame, *, label: str = "quality", per_class: int = PER_CLASS, id_col: str = "doc_id", text_col: str = "text"
) -> LineModel:
    """Fit on at most ``per_class`` labelled texts of each class; their line features reach the driver.

    Without labels of both classes every document scores one half.
    """
    small_batches(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, per_class, id_col, text_col)
    rows = sample.select("label", "text").mapInArrow(_lines, "label int, features binary, sizes binary").toArrow()
    value = rows.column("label").to_numpy()
    if len(set(value.tolist())) < 2:
        return LineModel(np.zeros(1 + 3 * N_OWN), np.zeros((2, 2)), np.zeros(2))
    texts = [
        (np.frombuffer(f.as_py(), np.float32).reshape(-1, 1 + 3 * N_OWN).astype(float), np.frombuffer(s.as_py(), np.int64))
        for f, s in zip(rows.column("features"), rows.column("sizes"))
    ]
    return fit(texts, value)


_SCORED = pa.schema([("id", pa.int64()), ("score", pa.float64())])


def _score(batches: Iterator[pa.RecordBatch], model: LineModel) -> Iterator[pa.RecordBatch]:
    for part in batches:
        share = good_shares(model, [line_features(text) for text in raw_texts(part.column(1))])
        yield batch({"id": part.column(0), "score": calibrated(model.scale, share)}, _SCORED)


def document_quality(docs: DataFrame, model: LineModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher is better) of every document's whole text.

    A null or empty text is one empty line and scored as such. Null and
    repeated ids are returned like any other; other columns are ignored. No
    shuffle.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(lambda part: _score(part, model), "id long, score double").withColumnRenamed("id", id_col)
