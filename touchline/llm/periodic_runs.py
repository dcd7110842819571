"""Stretches of a text that repeat themselves end to end, such as a phrase said forty times.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart
are identical), at least twice as long as ``q``, that no neighbouring word
extends. All runs of a text are found exactly:

1. A run is covered by six-word windows that recur inside it. Stretches
   without such windows are left out, which is nearly all of ordinary prose.
2. Ukkonen's algorithm builds the suffix tree of the remaining words and that
   of their reversal. On a tree's Euler tour the lowest common ancestor of two
   leaves is a range minimum, so the longest common extension (LCE) of two
   places, to the right or to the left, takes constant time.
3. Every run has a period that is the longest Lyndon word at its place, in the
   order of the words or in the inverse order. These two candidates for each
   place are extended in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import WordHashes, batch, mixed, raw_texts, small_batches, window_hashes

SHORTEST = 12
#: Words that a run of ``SHORTEST`` or more shares with itself one period on: max(12, 2q) - q is 6 at least.
OVERLAP = SHORTEST // 2

_HASHES = WordHashes()


class SuffixTree:
    """Suffix tree of a list of symbols whose last one, 0, occurs nowhere else.

    Node 0 is the root. For each other node, ``parent`` is known, ``depth`` (the
    symbols on the way to it) and ``start`` (a place of the first symbol below
    its parent). ``leaf`` has the node of each suffix.
    """

    def __init__(self, symbols: list[int]):
        size, base = len(symbols), max(symbols) + 1
        start, stop, link, parent, depth = ([0] * (2 * size + 1) for _ in range(5))
        leaf, edges = [0] * size, {}
        at = length = pending = top = nodes = 0
        for i, symbol in enumerate(symbols):
            waiting, pending = 0, pending + 1
            while pending:
                if not length:
                    at = i
                key = top * base + symbols[at]
                child = edges.get(key)
                if child is None:
                    made = top
                else:
                    first = start[child]
                    span = stop[child] - first
                    if length >= span:
                        at, length, top = at + span, length - span, child
                        continue
                    if symbols[first + length] == symbol:
                        length += 1
                        if waiting:
                            link[waiting] = top
                        break
                    nodes += 1
                    made = edges[key] = nodes
                    start[made], stop[made], parent[made], depth[made] = first, first + length, top, depth[top] + length
                    start[child], parent[child] = first + length, made
                    edges[made * base + symbols[first + length]] = child
                    key = made * base + symbol
                nodes += 1
                edges[key] = nodes
                suffix = i - pending + 1
                start[nodes], stop[nodes], parent[nodes], depth[nodes] = i, size, made, size - suffix
                leaf[suffix] = nodes
                if waiting:
                    link[waiting] = made
                waiting, pending = made, pending - 1
                if top:
                    top = link[top]
                elif length:
                    at, length = suffix + 1, length - 1
        self.leaf = np.array(leaf)
        self.parent, self.depth = np.array(parent[: nodes + 1]), np.array(depth[: nodes + 1])
        self.symbol = np.array(symbols)[start[: nodes + 1]]

    def tour(self, inverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Euler tour with the children in the order of their symbols, or in the inverse order (0 is always first).

        Returns each suffix's place among the leaves, and for each leaf the
        depth of its lowest common ancestor with the leaf before it.
        """
        symbol = self.symbol.copy()
        if inverse:
            symbol[symbol > 0] *= -1
            symbol[symbol == 0] = -self.symbol.max() - 1
        # The last child comes first, as the stack is emptied from its end.
        order = np.lexsort((-symbol[1:], self.parent[1:])) + 1
        bounds = np.searchsorted(self.parent[order], np.arange(len(symbol) + 1)).tolist()
        children = order.tolist()
        visited, stack = [], [0]
        while stack:
            node = stack.pop()
            visited.append(node)
            stack += children[bounds[node] : bounds[node + 1]]
        steps = np.empty(len(visited), np.int64)
        steps[visited] = np.arange(len(visited))
        leaves = np.sort(steps[self.leaf])
        # The tour goes up from a leaf to the parent of the node that it visits next.
        shared = np.append(0, self.depth[self.parent[np.array(visited)[leaves[:-1] + 1]]])
        return np.searchsorted(leaves, steps[self.leaf]), shared.astype(np.int32)


class Extensions:
    """Longest common extensions between places of a text, by range minima over its suffix tree's tour."""

    def __init__(self, place: np.ndarray, shared: np.ndarray):
        self.place, self.lows = place, [shared]
        while 2 ** len(self.lows) <= len(shared):
            row, half = self.lows[-1], 2 ** (len(self.lows) - 1)
            self.lows.append(np.minimum(row[:-half], row[half:]))

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, how many symbols from there on are the same."""
        a, b = self.place[a], self.place[b]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((last - first).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.lows[k][first[at]], self.lows[k][last[at] - 2**k])
        return out


def _next_smaller(place: np.ndarray) -> np.ndarray:
    """For each suffix but the last, where the next smaller one starts: the end of its longest Lyndon prefix."""
    rank = place.tolist()
    following = [0] * (len(rank) - 1)
    for i in range(len(rank) - 2, -1, -1):
        j = i + 1
        while rank[j] > rank[i]:
            j = following[j]
        following[i] = j
    return np.array(following, np.int64)


def runs_of(symbols: list[int]) -> np.ndarray:
    """All runs of a list of positive symbols, as rows (start, length, period), by start and period."""
    size = len(symbols)
    tree = SuffixTree([*symbols, 0])
    place, shared = tree.tour()
    right, ends = Extensions(place, shared), [_next_smaller(place), _next_smaller(tree.tour(inverse=True)[0])]
    del tree
    left = Extensions(*SuffixTree([*symbols[::-1], 0]).tour())
    i, j = np.tile(np.arange(size), 2), np.concatenate(ends)
    period = j - i
    start, end = i - left.between(size - i, size - j), j + right.between(i, j)
    found = np.stack([start, end - start, period], axis=1)[end - start >= np.maximum(SHORTEST, 2 * period)]
    found = np.unique(found, axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _repetitive(hashes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches that may hold runs: covered by windows that recur within the same stretch."""
    count = len(hashes) - OVERLAP + 1
    windows = window_hashes(hashes, OVERLAP)
    ordered = np.sort(windows)
    if not (ordered[1:] == ordered[:-1]).any():
        return []
    bounds = np.array([[0, len(hashes)]])
    while True:
        sizes = bounds[:, 1] - bounds[:, 0] - OVERLAP + 1
        part = np.repeat(np.arange(len(bounds)), sizes)
        at = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + bounds[part, 0]
        keys = windows[at] if len(bounds) == 1 else mixed(windows[at] + part.astype(np.uint64))
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        recurs = np.zeros(len(at), bool)
        recurs[order[1:][same]] = recurs[order[:-1][same]] = True
        change = np.zeros(len(hashes) + 1, np.int64)
        change[: count] += np.bincount(at[recurs], minlength=count)[:count]
        change[OVERLAP:] -= np.bincount(at[recurs], minlength=count)[:count]
        # Neighbouring stretches of an earlier pass stay apart: a run never goes over their border.
        covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
        edges = np.flatnonzero(np.diff(covered.astype(np.int8))).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] >= SHORTEST]
        if not len(edges) or (edges[:, 1] - edges[:, 0]).sum() == (bounds[:, 1] - bounds[:, 0]).sum():
            return [tuple(e) for e in edges.tolist()]
        bounds = edges


def word_runs(words: list[bytes]) -> np.ndarray:
    """All runs of a text's words, as rows (start, length, period), by start and period."""
    stretches = _repetitive(_HASHES.of(words))
    if not stretches:
        return np.empty((0, 3), np.int64)
    # One list for all stretches; a symbol of its own keeps each apart from the next.
    codes: dict[bytes, int] = {}
    symbols, place = [], []
    for number, (first, last) in enumerate(stretches):
        symbols += [2 * codes.setdefault(w, len(codes)) + 2 for w in words[first:last]] + [2 * number + 1]
        place += range(first, last + 1)
    found = runs_of(symbols)
    found[:, 0] = np.array(place)[found[:, 0]]
    return found


_ROWS = pa.schema(
    [
        ("id", pa.int64()),
        ("n_words", pa.int64()),
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("kept_text", pa.string()),
    ]
)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        out: dict[str, list] = {f.name: [] for f in _ROWS}
        for key, text in zip(part.column(0).to_pylist(), raw_texts(part.column(1))):
            words = text.split()
            found = word_runs(words)
            kept = words
            if len(found):
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, found[:, 0] + found[:, 2], 1)
                np.add.at(change, found[:, 0] + found[:, 1], -1)
                kept = [w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside]
            out["id"].append(key)
            out["n_words"].append(len(words))
            out["runs"].append([dict(zip(("start", "length", "period"), row)) for row in found.tolist()])
            out["kept_text"].append(b" ".join(kept).decode())
        yield batch(out, _ROWS)


def periodic_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's runs of 12 words or more, and its text with each run cut to one period.

    Returns ``id_col``, ``n_words``, ``runs`` (array of ``start``, ``length``
    and ``period`` in words, by start and period) and ``kept_text``: the words
    joined by one space, without those that a run holds beyond its first
    period. A null, empty or short text has no runs. Each row is treated on
    its own, so repeated rows and null ids are returned as they come; other
    columns are ignored. A text's trees take about 1 KB for each word that
    lies in repeated stretches.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept_text string"
    return texts.mapInArrow(_find, rows).withColumnRenamed("id", id_col)
