"""Removal of passages that an earlier document already holds.

A passage counts from 13 words on. Hashing every 13-word window of a corpus
would shuffle one row per word; difference-cover anchors need fewer:

1. **Anchors.** Seven-word windows are hashed only where the position modulo
   7 is 0, 1 or 3. Any two positions have a common shift of at most six words
   that takes both to such a place, so two equal 13-word windows always share
   an anchor at the same depth.
2. **Extension.** Only around anchors that occur in two documents are the
   13-word windows themselves hashed, and each is compared with the smallest
   id that holds the same window.

Before either shuffle a batch of documents settles what it can by itself: of a
passage that many of its documents share, it sends a single window to the
passage's key range. A passage in a third of all documents therefore costs
its range one window per batch, not one per document. The windows of a batch
travel packed, one row for each key range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import WordHashes, batch, mixed, raw_texts, small_batches, window_hashes

PASSAGE = 13
PERIOD = 7
#: Perfect difference cover: every difference modulo 7 is one between two of these.
COVER = np.array([True, True, False, True, False, False, False])
ANCHOR = PASSAGE - PERIOD + 1
#: Key ranges for each shuffle partition.
RANGES = 4

_HASHES = WordHashes()
_PACKED = pa.schema([("range", pa.int32())] + [(c, pa.binary()) for c in ("key", "check", "id", "place")])
_PLACES = pa.schema([("id", pa.int64()), ("place", pa.int32())])


def _packed(column: np.ndarray) -> bytes:
    """A column's bytes, all first bytes before all second ones: the upper bytes of ids and places then compress to nothing."""
    return column.view(np.uint8).reshape(len(column), -1).T.tobytes()


def _unpacked(rows: list[dict], name: str, kind: type) -> np.ndarray:
    parts = [np.frombuffer(r[name], np.uint8).reshape(np.dtype(kind).itemsize, -1).T for r in rows]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel()


def _groups(*keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows in order of key and id: their order, which are the first of their key, and the key's smallest and largest id."""
    order = np.lexsort((ids, *keys))
    first = np.append(True, np.logical_or.reduce([np.diff(k[order]) != 0 for k in keys]))[: len(order)]
    start = np.flatnonzero(first)
    size = np.diff(np.append(start, len(order)))
    return order, first, np.repeat(ids[order[start]], size), np.repeat(ids[order[start + size - 1]], size)


def _sent(keys: list[np.ndarray], checks: list[np.ndarray], ids: list[int], places: list[np.ndarray], ranges: int, earlier_only: bool):
    """One batch's windows, a row for each key range.

    Windows that recur under another (or only under a smaller) id of the
    batch are settled and travel without key. Of each key one window at least
    travels with it, for other batches.
    """
    key = np.concatenate([np.empty(0, np.uint64), *keys])
    check = np.concatenate([np.empty(0, np.uint32), *checks])
    own = np.repeat(np.array(ids, np.int64), [len(k) for k in keys])
    place = np.concatenate([np.empty(0, np.int32), *places]).astype(np.int32)
    order, first, low, high = _groups(key, check, ids=own)
    settled = own[order] != low if earlier_only else low != high
    out = []
    if settled.any():
        known = order[settled]
        out.append({"range": -1 - int(own[known[0]]) % ranges, "id": _packed(own[known]), "place": _packed(place[known])})
    # In order of their keys, the windows are in order of their ranges as well.
    order = order[~settled | first]
    order = order[np.argsort(key[order], kind="stable")]
    number = (key[order] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    bounds = np.flatnonzero(np.diff(number, prepend=-1, append=-1)) if len(order) else []
    for a, b in zip(bounds[:-1], bounds[1:]):
        own_rows = order[a:b]
        row = {"range": int(number[a]), "check": _packed(check[own_rows]), "id": _packed(own[own_rows]), "place": _packed(place[own_rows])}
        # An anchor needs no more of its key than the lower half: a chance match only means that some windows more are compared.
        out.append(row | {"key": _packed(key[own_rows].astype(np.uint64 if earlier_only else np.uint32))})
    return pa.RecordBatch.from_pylist(out, schema=_PACKED)


def _recurring(earlier_only: bool) -> Callable[[pa.Table], pa.Table]:
    """For one key range: the places of each document whose windows recur under another (or only under a smaller) id."""

    def find(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own, place = _unpacked(rows, "id", np.int64), _unpacked(rows, "place", np.int32)
        if rows[0]["range"] >= 0:
            keys = [_unpacked(rows, "key", np.uint64 if earlier_only else np.uint32)]
            if earlier_only:
                keys.append(_unpacked(rows, "check", np.uint32))
            order, _, low, high = _groups(*keys, ids=own)
            found = order[own[order] != low if earlier_only else low != high]
            own, place = own[found], place[found]
        return pa.Table.from_arrays([pa.array(own), pa.array(place)], schema=_PLACES)

    return find


def _anchors(ranges: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            keys, places = [], []
            for text in raw_texts(part.column(1)):
                hashes = window_hashes(_HASHES.of(text.split()), ANCHOR)
                places.append(np.flatnonzero(np.resize(COVER, len(hashes))))
                keys.append(hashes[places[-1]])
            yield _sent(keys, [np.zeros(len(k), np.uint32) for k in keys], part.column(0).to_pylist(), places, ranges, earlier_only=False)

    return send


def _windows(ranges: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            keys, checks, places, ids = [], [], [], []
            for key, text, anchors in zip(part.column("id").to_pylist(), raw_texts(part.column("text")), part.column("places")):
                if not anchors.is_valid:
                    continue
                words = _HASHES.of(text.split())
                hashes = window_hashes(words, PASSAGE)
                near = np.zeros(len(hashes) + PERIOD, bool)
                at = anchors.values.to_numpy()
                for shift in range(PERIOD):
                    near[np.minimum(np.maximum(at - shift, 0), len(hashes))] = True
                place = np.flatnonzero(near[: len(hashes)])
                ids.append(key)
                keys.append(hashes[place])
                # With 96 bits, no two different passages of even 10^13 are expected to be taken for one.
                checks.append(window_hashes(mixed(words), PASSAGE)[place].astype(np.uint32))
                places.append(place)
            yield _sent(keys, checks, ids, places, ranges, earlier_only=True)

    return send


_REST = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])


def _rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        out: dict[str, list] = {f.name: [] for f in _REST}
        for key, text, starts in zip(part.column("id").to_pylist(), raw_texts(part.column("text")), part.column("places")):
            words = text.split()
            change = np.zeros(len(words) + 1, np.int64)
            if starts.is_valid:
                at = np.unique(starts.values.to_numpy())
                change[at] += 1
                change[at + PASSAGE] -= 1
            gone = np.cumsum(change[:-1]) > 0
            out["id"].append(key)
            out["n_words"].append(len(words))
            out["n_removed"].append(int(gone.sum()))
            out["kept_text"].append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode())
        yield batch(out, _REST)


def without_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words that lie in a 13-word window also found under a smaller id.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept_text`` (the
    remaining words, joined by one space). Windows are compared as the input
    has them, not as earlier removals leave them; a window that recurs only
    within its own document stays. A null or blank text has no words. Ids
    are expected to be unique: rows with the same id count as one document,
    and rows without an id are returned whole and compared with nothing.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = "`range` int, key binary, check binary, id binary, place binary"

    def with_places(sent: DataFrame, earlier_only: bool) -> DataFrame:
        found = sent.groupBy("range").applyInArrow(_recurring(earlier_only), "id long, place int")
        places = found.groupBy("id").agg(F.collect_list("place").alias("places"))
        # The same left join both times, so that Spark shuffles the texts once.
        return texts.join(places, "id", "left").select("id", "text", "places")

    anchors = texts.where("id is not null").mapInArrow(_anchors(ranges), row)
    windows = with_places(anchors, earlier_only=False).mapInArrow(_windows(ranges), row)
    rest = with_places(windows, earlier_only=True)
    return rest.mapInArrow(_rest, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
