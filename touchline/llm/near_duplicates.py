"""Near-duplicate documents by MinHash with one permutation.

Every document is reduced to its set of word shingles and one signature:

1. **One permutation.** Each shingle is hashed once. The hash picks one of
   256 bins, and a bin keeps its smallest hash.
2. **Optimal densification.** An empty bin copies the bin that comes first in
   its own fixed random order, so short texts too get a full signature whose
   bins agree with the probability of the sets' similarity.
3. **Bands.** Six bins together name a bucket; 42 bands give each document 42
   buckets. Two sets with a similarity of 0.8 share none of them about three
   times in a million.
4. **Stars.** In each bucket only the smallest id is paired with the others:
   a bucket of n documents gives n - 1 candidate pairs.
5. **Full sets decide.** A candidate pair is a link only if the shingle sets
   themselves are similar enough.
6. **Members among themselves.** Where the documents paired with one centre
   still belong to more than one component, all of them are compared with each
   other, so every pair that shares a bucket is either linked already or has
   been decided by its full sets. Large groups are dealt out in blocks, and
   each pair of blocks is compared in one piece without a row for each pair.

Documents with equal sets are one node throughout, so thousands of copies
cost as much as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import smallest_reachable
from touchline.llm.words import MULTIPLIER, WordHashes, batch, mixed, raw_texts, small_batches, window_hashes
from touchline.session import cut_lineage

BINS = 256
ROWS = 6
BANDS = BINS // ROWS
#: Bytes of centres' shingle sets that are sent to all executors at most; more are joined by a shuffle.
BROADCAST_BYTES = 8 * 1024 * 1024
#: Ids up to this many are sent to all executors (8 bytes each); more of them are joined by a shuffle.
BROADCAST_IDS = 4_000_000
#: Shingles in a block of a group on average (8 bytes each); two blocks are compared at a time.
BLOCK_SHINGLES = 250_000

_HASHES = WordHashes()
_DONORS = np.argsort(np.random.default_rng(20).random((BINS, BINS)), axis=1)
_EDGES = (np.arange(BINS, dtype=np.uint64) << np.uint64(56)).astype(np.uint64)
_POWERS = np.array([pow(int(MULTIPLIER), k, 2**64) for k in range(ROWS)], np.uint64)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; the whole sequence if it has fewer words."""
    hashes = _HASHES.of(text.lower().split())
    return np.unique(window_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 256 densified bins of a non-empty, sorted shingle set."""
    at = np.searchsorted(shingles, _EDGES)
    filled = np.diff(np.append(at, len(shingles))) > 0
    values = shingles[np.minimum(at, len(shingles) - 1)]
    empty = np.flatnonzero(~filled)
    for width in (16, BINS):
        donors = _DONORS[empty, :width]
        usable = filled[donors]
        found = usable.any(axis=1)
        values[empty[found]] = values[donors[found, usable[found].argmax(axis=1)]]
        empty = empty[~found]
    return values


_SIGNED = pa.schema(
    [("id", pa.int64()), ("n_shingles", pa.int64()), ("same", pa.binary()), ("buckets", pa.list_(pa.int64()))]
)


def _signed(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for part in batches:
        out: dict[str, list] = {f.name: [] for f in _SIGNED}
        for key, text in zip(part.column(0).to_pylist(), raw_texts(part.column(1))):
            shingles = shingle_set(text, words)
            out["id"].append(key)
            out["n_shingles"].append(len(shingles))
            if not len(shingles):
                out["same"].append(None)
                out["buckets"].append(None)
                continue
            values = signature(shingles)
            bands = (values[: BANDS * ROWS].reshape(BANDS, ROWS) * _POWERS).sum(axis=1, dtype=np.uint64)
            out["same"].append(xxhash.xxh3_128_digest(shingles.tobytes()))
            out["buckets"].append(mixed(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
        yield batch(out, _SIGNED)


_SETS = pa.schema([("id", pa.int64()), ("shingles", pa.binary())])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for part in batches:
        sets = [shingle_set(text, words).tobytes() for text in raw_texts(part.column(1))]
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], schema=_SETS)


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for part in batches:
        keep = []
        for one, other in zip(part.column("one"), part.column("other")):
            x, y = (np.frombuffer(s.as_py(), np.uint64) for s in (one, other))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
        yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def sets_of(texts: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``(id, shingles)``: the full shingle sets of those ``texts (id, text)`` whose id is in ``ids``.

    The ids go to every executor while they are few; beyond ``BROADCAST_IDS``
    they are joined by a shuffle.
    """
    ids = cut_lineage(ids.distinct())
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    found = texts.join(ids, "id", "left_semi").select("id", "text")
    return cut_lineage(found.mapInArrow(lambda part: _sets(part, words), "id long, shingles binary"))


def confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs (a: centre, b)`` whose full shingle sets are similar."""
    centres = sets.join(pairs.select(F.col("a").alias("id")).distinct(), "id", "left_semi").toDF("a", "one")
    if (centres.agg(F.sum(F.octet_length("one"))).first()[0] or 0) <= BROADCAST_BYTES:
        centres = F.broadcast(centres)
    both = pairs.join(sets.toDF("b", "other"), "b").join(centres, "a")
    return both.mapInArrow(lambda part: _similar(part, percent), "a long, b long")


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Component of near-duplicates of every document.

    Two documents are linked when their sets of ``words``-word shingles
    (ASCII letters lower-cased) share at least ``percent`` per cent of their
    union. Returns ``id_col``, ``n_shingles`` (set size), ``component_id``
    (smallest id reachable over links, itself included) and ``kept`` (true for
    the document that stands for its component).

    A null or blank text has an empty set and is linked with nothing. A text
    with fewer words than a shingle is one shingle. Rows that repeat an id are
    returned as often as they occur; rows without an id are returned with a
    null component and kept. Other columns are ignored.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = cut_lineage(
        texts.mapInArrow(
            lambda part: _signed(part, words), "id long, n_shingles long, same binary, buckets array<long>"
        )
    )
    sets = signed.where("same is not null and id is not null")
    first = sets.groupBy("same").agg(F.min("id").alias("node"))
    nodes = sets.join(first, (sets.id == first.node) & (sets.same == first.same), "left_semi")
    members = nodes.select("id", F.explode("buckets").alias("bucket"))

    centres = members.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    stars = members.join(centres, "bucket").where("id <> centre")
    stars = cut_lineage(stars.select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct())
    sets = sets_of(texts, stars.select(F.explode(F.array("a", "b")).alias("id")), words)
    links = cut_lineage(confirmed(sets, stars, percent))
    found = smallest_reachable(links)

    more = cut_lineage(links_among_members(stars, found, nodes.select("id", "n_shingles"), sets, percent))
    if not more.isEmpty():
        found = smallest_reachable(links.union(more))

    component = first.join(found, first.node == found.id, "left").select(
        "same", F.coalesce("component", "node").alias("component_id")
    )
    out = signed.join(component, "same", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def links_among_members(
    stars: DataFrame, found: DataFrame, sizes: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Links between documents of different components that were paired with the same centre.

    A group of n blocks gives n (n + 1) / 2 pairs of blocks, each compared in
    one task, and every document is sent to n of them. Links that would only
    join what another link of the same two blocks has joined are left out.
    """
    label = F.coalesce("component", "id").alias("label")
    placed = stars.select(F.col("a").alias("centre"), F.col("b").alias("id")).join(found, "id", "left").join(sizes, "id")
    placed = cut_lineage(placed.select("centre", "id", label, "n_shingles"))
    groups = placed.groupBy("centre").agg(
        F.min("label").alias("low"),
        F.max("label").alias("high"),
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"),
    )
    dealt = placed.join(groups.where("low < high"), "centre").select(
        "centre", "id", "label", F.expr("pmod(xxhash64(id), blocks)").alias("block"), F.expr("explode(sequence(0, blocks - 1))").alias("other")
    )
    cell = ["centre", "low", "high"]
    dealt = dealt.select("centre", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "label")
    return (
        dealt.join(sets, "id")
        .select(*cell, "block", "id", "label", "shingles")
        .repartition(*cell)
        .sortWithinPartitions(*cell)
        .mapInArrow(lambda part: _compared(part, percent), "a long, b long")
    )


def _compared(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with the same centre and pair of blocks."""
    rows = (row for part in batches for row in zip(*(column.to_pylist() for column in part.columns)))
    for (_, low, high), cell in groupby(rows, key=itemgetter(0, 1, 2)):
        block, ids, labels, sets = zip(*(row[3:] for row in cell))
        links = linked_members(np.array(block), np.array(labels), [np.frombuffer(s, np.uint64) for s in sets], low == high, percent)
        if links:
            yield batch({"a": [ids[x] for x, _ in links], "b": [ids[y] for _, y in links]}, _LINKS)


def linked_members(
    block: np.ndarray, labels: np.ndarray, sets: list[np.ndarray], within: bool, percent: int
) -> list[tuple[int, int]]:
    """Places of similar sets with different labels, in one block or (if not ``within``) across two.

    Labels joined by a link count as one from then on.
    """
    names, counts = np.unique(labels, return_counts=True)
    if len(names) < 2:
        return []
    labels, links = labels.copy(), []
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(distinct), np.int32)
    # Every pair with two labels has an end outside the commonest one.
    for x in np.flatnonzero(labels != names[counts.argmax()]):
        open_ = (labels != labels[x]) & (100 * np.minimum(sizes, sizes[x]) >= percent * np.maximum(sizes, sizes[x]))
        others = np.flatnonzero(open_ if within else open_ & (block != block[x]))
        if not len(others):
            continue
        own = codes[starts[x] : ends[x]]
        held[own] = 1
        if 8 * len(others) < len(sets):
            shared = np.array([held[codes[starts[y] : ends[y]]].sum() for y in others])
        else:
            shared = np.add.reduceat(held[codes], starts)[others]
        held[own] = 0
        for y in others[100 * shared >= percent * (sizes[x] + sizes[others] - shared)]:
            if labels[y] != labels[x]:
                links.append((int(x), int(y)))
                labels[labels == labels[y]] = labels[x]
    return links
