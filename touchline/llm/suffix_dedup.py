"""Removal of every string of 400 bytes that also occurs elsewhere, by a distributed suffix array.

A suffix array lists the places of a text in the order of what follows them,
so equal strings stand side by side. Sorting a place for each byte of a corpus
would move hundreds of times its size. Here the array is sparse, yet exact:

1. **Anchors.** Of the first 256 places of each 400-byte string, the one whose
   next 8 bytes have the least hash is its anchor. Equal strings have equal
   anchors at the same depth, so one suffix in about 128 stands for all strings
   around it. Anchors whose next 145 bytes occur only once are dropped.
2. **Sorted runs.** Each batch of texts sorts the suffixes at its anchors, 400
   bytes of each, and cuts the run at the borders of key ranges. A run travels
   front-coded: each suffix without the prefix that it shares with the one before.
3. **Merge.** A key range's runs are merged by a loser tree that knows the
   prefixes which its suffixes share, and never compares those bytes again.
   Within the merged order, strings are equal where the shared prefix is long
   enough and the bytes before the anchors are the same.

Suffixes that a batch holds twice travel once, so text that millions of
documents share costs a key range one suffix a batch. Where equal strings lie
in two key ranges, a hash of the strings near the border finds them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.words import MULTIPLIER, batch, mixed, raw_texts, small_batches

LENGTH = 400
#: Places of a string among which its anchor is chosen, and bytes after an anchor that all its strings hold.
SPREAD = 256
REACH = LENGTH - SPREAD + 1
#: Key ranges for each shuffle partition, and the sample that the borders between them are taken from: documents for
#: each range, and suffixes of each document. They only decide how evenly the work is spread.
RANGES, SAMPLED_TEXTS, SAMPLED_SUFFIXES = 4, 8, 8
#: Texts are handled together until they have so many bytes.
CHUNK = 1 << 18

_INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 2**64))
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


class Texts:
    """Some texts joined into one, with hashes of any stretch from sums over the beginnings."""

    def __init__(self, texts: list[bytes]):
        self.text = b"".join(texts)
        self.first = np.cumsum([0] + [len(t) for t in texts])
        self.symbols = np.frombuffer(self.text, np.uint8)
        self.sums: dict[int, np.ndarray] = {}

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text of each anchor, its place in ``text``, and how far before it the first of its strings starts."""
        count = len(self.text) - LENGTH + 1
        if count <= 0:
            return (np.empty(0, np.int64),) * 3
        size = count + SPREAD - 1
        eight = np.empty(size, np.uint64)
        for k in range(8):
            eight[k::8] = np.frombuffer(self.text, "<u8", len(range(k, size, 8)), k)
        # The hash in the upper half, the place in the lower: the first of equal hashes is the least.
        least = (eight * MULTIPLIER) & np.uint64(0xFFFFFFFF00000000) | np.arange(size, dtype=np.uint64)
        width = 1
        while width < SPREAD:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        own = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))[:count]
        start = np.flatnonzero(np.arange(count) + LENGTH <= self.first[own + 1])
        place = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.diff(place, prepend=-1) != 0
        return own[start[new]], place[new], place[new] - start[new]

    def hashes(self, first: np.ndarray, last: np.ndarray, salt: int = 0) -> np.ndarray:
        """64-bit hashes of the stretches from ``first`` to ``last``."""
        up, down = _powers(len(self.text))
        if salt not in self.sums:
            self.sums[salt] = np.zeros(len(self.text) + 1, np.uint64)
            np.cumsum(mixed(_BYTES + np.uint64(salt))[self.symbols] * up[: len(self.text)], out=self.sums[salt][1:])
        sums = self.sums[salt]
        return mixed((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse, up to ``size`` at least."""
    if len(_POWERS[0]) <= size:
        for k, factor in enumerate((MULTIPLIER, _INVERSE)):
            _POWERS[k] = np.full(max(size + 1, 2 * CHUNK), factor)
            _POWERS[k][0] = 1
            np.multiply.accumulate(_POWERS[k], out=_POWERS[k])
    return _POWERS


def _chunks(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Rows that end with a text, in lists of about ``CHUNK`` bytes."""
    found, size = [], 0
    for row in rows:
        found.append(row)
        size += len(row[-1])
        if size >= CHUNK:
            yield found
            found, size = [], 0
    if found:
        yield found


def _shared(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the common prefix of two strings that share ``known`` bytes at least."""
    a, b = a[known:], b[known:]
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return known + size - (differ.bit_length() + 7) // 8


def _repeats(*ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows in order: which are equal to the one before, and which to the one after."""
    same = np.logical_and.reduce([column[1:] == column[:-1] for column in ordered])
    size = len(ordered[0])
    return np.append(False, same)[:size], np.append(same, False)[:size]


# 1. Anchors that recur.

_ANCHORS = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("spot", pa.int64())])


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``spot`` packs the place, how far its strings reach back, and whether the batch shows that it recurs."""
    for part in batches:
        keys, ids, spots = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for rows in _chunks(zip(part.column(0).to_pylist(), raw_texts(part.column(1)))):
            texts = Texts([text for _, text in rows])
            own, place, back = texts.anchors()
            keys.append(texts.hashes(place, place + REACH))
            ids.append(np.array([key for key, _ in rows], np.int64)[own])
            spots.append((place - texts.first[own]) * SPREAD + back)
        key, own, spot = map(np.concatenate, (keys, ids, spots))
        order = np.argsort(key)
        again, more = _repeats(key[order])
        known = np.zeros(len(key), bool)
        known[order] = again | more
        # All but one row of a string that recurs in the batch travel under keys of their own.
        moved = order[again]
        key[moved] = mixed(own[moved].view(np.uint64) * MULTIPLIER + spot[moved].view(np.uint64))
        yield batch({"key": key.view(np.int64), "id": own, "spot": spot * 2 + known}, _ANCHORS)


# 2. Sorted runs.

_RUNS = pa.schema([("range", pa.int32())] + [(c, pa.binary()) for c in ("shared", "rest", "rest_size", "before", "back", "id", "place", "twice")])


def _run(number: int, rows: list[tuple[bytes, bytes, int, int, bool]]) -> dict[str, object]:
    """One row: the sorted suffixes of a batch in one key range, front-coded."""
    shared = [0] + [_shared(a[0], b[0]) for a, b in zip(rows, rows[1:])]
    packed = {
        "shared": np.array(shared, np.uint16), "rest_size": np.array([len(r[0]) - n for r, n in zip(rows, shared)], np.uint16),
        "back": np.array([len(r[1]) for r in rows], np.uint16), "id": np.array([r[2] for r in rows], np.int64),
        "place": np.array([r[3] for r in rows], np.int64), "twice": np.array([r[4] for r in rows], np.uint8),
    }
    rest, before = b"".join(r[0][n:] for r, n in zip(rows, shared)), b"".join(r[1] for r in rows)
    return {"range": number, "rest": rest, "before": before} | {name: column.tobytes() for name, column in packed.items()}


def _sorted_runs(borders: list[bytes]):
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            columns = (part.column("id").to_pylist(), part.column("found"), raw_texts(part.column("text")))
            suffixes, found = [], [np.empty((7, 0), np.int64)]
            joined = []
            for rows in _chunks((key, spots.values.to_numpy(), text) for key, spots, text in zip(*columns) if spots.is_valid):
                texts = Texts([text for *_, text in rows])
                own = np.repeat(np.arange(len(rows)), [len(spots) for _, spots, _ in rows])
                place, back = np.divmod(np.concatenate([spots for _, spots, _ in rows]), SPREAD)
                place = place + texts.first[own]
                last = np.minimum(place + LENGTH, texts.first[own + 1])
                # Hashes of all that a suffix stands for, the bytes before its anchor included.
                whole = [mixed(texts.hashes(place - back, last, salt) + back.astype(np.uint64)).view(np.int64) for salt in (0, 1)]
                ids = np.array([key for key, *_ in rows], np.int64)[own]
                found.append(np.stack([*whole, np.full(len(place), len(joined)), ids, place, back, texts.first[own]]))
                joined.append((texts.text, texts.first))
            rows = np.concatenate(found, axis=1)
            rows = rows[:, np.lexsort((rows[1], rows[0]))]
            again, twice = _repeats(rows[0], rows[1])
            for (number, key, place, back, first), more in zip(rows[2:, ~again].T.tolist(), twice[~again].tolist()):
                text, bounds = joined[number]
                last = min(place + LENGTH, int(bounds[np.searchsorted(bounds, place, "right")]))
                suffixes.append((text[place:last], text[place - back : place], key, place - first, more))
            suffixes.sort(key=lambda row: row[0])
            ranges: dict[int, list] = {}
            for row in suffixes:
                ranges.setdefault(bisect_right(borders, row[0]), []).append(row)
            out = [_run(number, own) for number, own in ranges.items()]
            if again.any():
                out.append(_known_starts(rows[3:, again], len(borders) + 1))
            yield pa.RecordBatch.from_pylist(out, schema=_RUNS)

    return sort


def _known_starts(rows: np.ndarray, ranges: int) -> dict[str, object]:
    """A row of suffixes whose strings their batch has shown to recur; it needs no merge and goes to a range of its own."""
    ids, place, back, first = rows
    starts = np.stack([place - first - back, place - first], axis=1)
    return {"range": -1 - int(ids[0]) % ranges, "id": ids.tobytes(), "place": starts.tobytes()}


# 3. Merge.


class LoserTree:
    """Merges sorted runs of strings, comparing no byte that is known to be shared.

    Every string waiting in the tree remembers how many bytes it shares with
    the last one that passed it. Of two strings, the one that shares more with
    the last string put out comes first; only if both share the same number
    are they compared, from there on.
    """

    def __init__(self, runs: list[tuple[list[bytes], list[int]]]):
        self.runs = runs
        self.width = 1 << max(len(runs) - 1, 0).bit_length()
        self.next = [0] * len(runs)
        # (run or -1 if it is used up, shared bytes) of the loser at each node; node 0 has the winner.
        self.nodes = [(-1, 0)] * self.width
        self.nodes[0] = self._play(1)

    def _play(self, node: int) -> tuple[int, int]:
        if node >= self.width:
            run = node - self.width
            return (run if run < len(self.runs) and self.runs[run][0] else -1, 0)
        winner, self.nodes[node] = self._match(self._play(2 * node), self._play(2 * node + 1))
        return winner

    def _match(self, a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        if b[0] < 0 or (a[0] >= 0 and a[1] > b[1]):
            return a, b
        if a[0] < 0 or b[1] > a[1]:
            return b, a
        known = a[1]
        x, y = self.runs[a[0]][0][self.next[a[0]]], self.runs[b[0]][0][self.next[b[0]]]
        both = _shared(x, y, known)
        if x[both : both + 1] <= y[both : both + 1]:
            return a, (b[0], both)
        return b, (a[0], both)

    def __iter__(self) -> Iterator[tuple[int, int, int]]:
        """(run, place in the run, bytes shared with the string before), in order."""
        while self.nodes[0][0] >= 0:
            run, shared = self.nodes[0]
            at = self.next[run]
            yield run, at, shared
            self.next[run] = at + 1
            strings, known = self.runs[run]
            rising = (run, known[at + 1]) if at + 1 < len(strings) else (-1, 0)
            node = (self.width + run) // 2
            while node:
                rising, self.nodes[node] = self._match(rising, self.nodes[node])
                node //= 2
            self.nodes[0] = rising


def _unpacked(row: dict) -> tuple[list[bytes], list[int]]:
    """A run's suffixes and the bytes that each shares with the one before."""
    shared = np.frombuffer(row["shared"], np.uint16).tolist()
    strings, last, at = [], b"", 0
    for known, size in zip(shared, np.frombuffer(row["rest_size"], np.uint16).tolist()):
        last = last[:known] + row["rest"][at : at + size]
        strings.append(last)
        at += size
    return strings, shared


def equal_strings(
    shared: np.ndarray, size: np.ndarray, before: np.ndarray, anchor: np.ndarray, back: np.ndarray, twice: np.ndarray
) -> np.ndarray:
    """Which 400-byte strings around sorted suffixes recur: a row for each suffix, a column for each depth of the anchor.

    Each suffix has ``size`` bytes and shares ``shared`` of them with the one
    before it. The ``back`` bytes in front of it end at place ``anchor`` of ``before``.
    """
    recur = np.zeros((len(shared), SPREAD), bool)
    left = np.zeros(len(shared), np.uint64)
    for depth in range(int(back.max(initial=0)) + 1):
        if depth:
            left = left * MULTIPLIER + _BYTES[before[np.maximum(anchor - depth, 0)]]
        at = np.flatnonzero((back >= depth) & (size >= LENGTH - depth))
        group = np.cumsum(shared < LENGTH - depth)[at]
        own = left[at]
        order = np.argsort(mixed(own + group.astype(np.uint64) * MULTIPLIER))
        same = (group[order[1:]] == group[order[:-1]]) & (own[order[1:]] == own[order[:-1]])
        recur[at[order[1:][same]], depth] = recur[at[order[:-1][same]], depth] = True
        recur[at[twice[at]], depth] = True
    return recur


_FOUND = pa.schema([(c, pa.int64()) for c in ("key", "key2", "id", "first", "last")] + [("sure", pa.bool_())])


def _merge(borders: list[bytes]):
    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        number = rows[0]["range"]
        if number < 0:
            starts = np.concatenate([np.frombuffer(r["place"], np.int64) for r in rows]).reshape(-1, 2)
            ids = np.concatenate([np.frombuffer(r["id"], np.int64) for r in rows])
            return _found(ids, starts[:, 0], starts[:, 1])
        runs = [_unpacked(r) for r in rows]
        order = np.array(list(LoserTree(runs)), np.int64).reshape(-1, 3)
        offset = np.cumsum([0] + [len(r[0]) for r in runs])
        at, shared = offset[order[:, 0]] + order[:, 1], order[:, 2].copy()

        def column(name: str, kind: type) -> np.ndarray:
            return np.concatenate([np.frombuffer(r[name], kind) for r in rows])[at]

        strings = [runs[run][0][k] for run, k in order[:, :2].tolist()]
        ids, place, back, twice = column("id", np.int64), column("place", np.int64), column("back", np.uint16).astype(np.int64), column("twice", bool)
        size = np.array([len(s) for s in strings])
        before = b"".join(r["before"] for r in rows)
        anchor = np.cumsum(np.concatenate([np.frombuffer(r["back"], np.uint16) for r in rows]).astype(np.int64))[at]
        shared[0] = 0
        recur = equal_strings(shared, size, np.frombuffer(before + b"\0", np.uint8), anchor, back, twice)

        # Starts one after the other are one row; they go down as the depth goes up.
        change = np.diff(np.pad(recur, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, low), (_, high) = np.nonzero(change == 1), np.nonzero(change == -1)
        out = [_found(ids[row], place[row] - high + 1, place[row] - low)]

        # An equal string in another range shares as much with the border between.
        lower = _shared(borders[number - 1], strings[0]) if number else 0
        upper = _shared(borders[number], strings[-1]) if number < len(borders) else 0
        near = np.minimum.accumulate(np.append(lower, shared[1:]))
        near = np.maximum(near, np.minimum.accumulate(np.append(upper, shared[:0:-1]))[::-1])
        seen: dict[tuple[int, int], bool] = {}
        edge: list[tuple[int, int, int, int]] = []
        for i in np.flatnonzero(near >= REACH).tolist():
            for depth in range(max(0, LENGTH - int(near[i])), int(back[i]) + 1):
                if size[i] < LENGTH - depth:
                    continue
                whole = before[anchor[i] - depth : anchor[i]] + strings[i][: LENGTH - depth]
                value = xxhash.xxh3_128_intdigest(whole)
                key = (value >> 64) - 2**63, value % 2**64 - 2**63
                if key not in seen:
                    seen[key] = True
                    edge.append((*key, int(ids[i]), int(place[i]) - depth))
        if edge:
            columns = np.array(edge, np.int64).T
            out.append(_found(columns[2], columns[3], columns[3], columns[0], columns[1]))
        return pa.concat_tables(out)

    return merge


def _found(ids: np.ndarray, first: np.ndarray, last: np.ndarray, *keys: np.ndarray) -> pa.Table:
    """Starts of strings that recur for sure, or of strings that recur if another range has the same ``keys``."""
    columns = {"id": ids, "first": first, "last": last, "sure": np.full(len(ids), not keys)}
    columns |= dict(zip(("key", "key2"), keys or (ids, first)))
    return pa.Table.from_batches([batch(columns, _FOUND)])


# 4. What is left.

_REST = pa.schema([(c, pa.int64()) for c in ("id", "n_bytes", "n_removed", "n_spans")] + [("kept", pa.binary())])


def _rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        out: dict[str, list] = {f.name: [] for f in _REST}
        for key, text, starts in zip(part.column("id").to_pylist(), raw_texts(part.column("text")), part.column("found")):
            kept, removed, spans = text, 0, 0
            if starts.is_valid:
                first, last = (starts.values.field(k).to_numpy() for k in (0, 1))
                change = np.zeros(len(text) + 1, np.int64)
                np.add.at(change, np.minimum(first, len(text)), 1)
                np.add.at(change, np.minimum(last + LENGTH, len(text)), -1)
                gone = np.cumsum(change[:-1]) > 0
                removed, spans = int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            for name, value in zip(out, (key, len(text), removed, spans, kept)):
                out[name].append(value)
        yield batch(out, _REST)


def _sampled_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        found = []
        for text in raw_texts(part.column(0)):
            place = Texts([text]).anchors()[1]
            found += [text[p : p + LENGTH] for p in place[:: len(place) // SAMPLED_SUFFIXES + 1].tolist()]
        yield pa.RecordBatch.from_pydict({"suffix": pa.array(found, pa.binary())})


def _borders(texts: DataFrame, ranges: int) -> list[bytes]:
    """Strings that cut the order of suffixes into about equal ranges, taken from a bounded sample.

    Each is cut off after the byte that tells it from the sampled suffix before it.
    """
    share = min(1.0, ranges * SAMPLED_TEXTS / max(texts.count(), 1))
    sample = texts.select("text").sample(share, seed=1).mapInArrow(_sampled_suffixes, "suffix binary")
    found = sorted({bytes(row[0]) for row in sample.collect()})
    cuts = sorted({len(found) * k // ranges for k in range(1, ranges)} - {0})
    return [found[k][: _shared(found[k - 1], found[k]) + 1] for k in cuts]


def without_recurring_strings(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes of any 400-byte string that starts anywhere else as well.

    Returns ``id_col``, ``n_bytes`` (of the text as UTF-8), ``n_removed``,
    ``n_spans`` (stretches removed) and ``kept``, the remaining bytes. A cut may
    fall inside a character, so ``kept`` is binary. Strings are compared as the
    input has them, within one document too and with overlaps; every copy goes,
    the first as well. A null text counts as empty. Ids are expected to be
    unique: a repeated row is one more copy, and rows with the same id lose the
    same places. Rows without an id are returned whole and compared with
    nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    borders = _borders(texts, RANGES * int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = texts.where("id is not null").mapInArrow(_find_anchors, "key long, id long, spot long")
    recurring = found.withColumn("copies", F.count("*").over(Window.partitionBy("key"))).where("spot % 2 = 1 or copies > 1")
    spots = recurring.groupBy("id").agg(F.collect_set(F.expr("spot div 2")).alias("found"))

    def with_text(found: DataFrame) -> DataFrame:
        # The same left join both times, so that Spark shuffles the texts once.
        return texts.join(found, "id", "left").select("id", "text", "found")

    columns = ", ".join(f"`{c}` binary" for c in _RUNS.names[1:])
    runs = with_text(spots).mapInArrow(_sorted_runs(borders), f"`range` int, {columns}")
    starts = runs.groupBy("range").applyInArrow(_merge(borders), "key long, key2 long, id long, first long, last long, sure boolean")
    # Two anchors can report one start, which is no copy of itself.
    place, same = F.struct("id", "first"), Window.partitionBy("key", "key2")
    equal = starts.withColumns({"low": F.min(place).over(same), "high": F.max(place).over(same)}).where("sure or low < high")
    gone = equal.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("found"))
    rest = with_text(gone).mapInArrow(_rest, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return rest.withColumnRenamed("id", id_col)
