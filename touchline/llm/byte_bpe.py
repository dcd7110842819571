"""Byte-level BPE: texts to token ids and back.

A text is cut by the vocabulary's split pattern, and each piece is merged on
its own. Merging uses a segment tree over the piece's byte positions: a leaf
holds the rank of the pair that starts at its position, an inner node the
leftmost smallest rank below it. The root therefore names the next merge;
each merge changes the merged token's and its left neighbour's pair, and
those leaves are updated up to the root in logarithmic time.

Pieces are merged in blocks of equal tree size, so that one NumPy operation
serves the same step of thousands of pieces. A worker remembers the ids of
pieces it has met, since texts repeat most of their words.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import batch, small_batches

#: Split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS_FILE = "byte_bpe_50k.tiktoken"
NO_PAIR = np.int32(2**31 - 1)
#: Leaves (pieces x positions) merged at a time: about 20 MB of trees.
BLOCK_LEAVES = 1 << 19
#: Pieces of more bytes are merged one at a time.
LONG_PIECE = 256
#: Characters of text whose pieces are held at a time.
CHUNK_CHARS = 2_000_000


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class BytePairs:
    """A vocabulary of byte strings by rank, with encoding and decoding.

    ``rank_lines`` is the content of a rank file: on each line a token in
    base64 and its rank, which is also its id.
    """

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN, remember: int = 600_000):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines())}
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)
        self.byte_pairs = np.full((256, 256), NO_PAIR, np.int32)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.byte_pairs[token[0], token[1]] = rank
        self.flat = np.frombuffer(b"".join(self.tokens[k] for k in sorted(self.tokens)), np.uint8)
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.sizes[list(self.tokens)] = [len(t) for t in self.tokens.values()]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.pairs = pairs
        self.findall = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.remember = remember

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of ids makes; ``NO_PAIR`` where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (right >= 0), self.pair_ranks[at], NO_PAIR)

    def merge_block(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Packed ids of pieces of at most ``width`` bytes (a power of two)."""
        count = len(pieces)
        rows = np.arange(count)
        lengths = np.array([len(p) for p in pieces])
        inside = np.arange(width) < lengths[:, None]
        raw = np.zeros((count, width), np.uint8)
        raw[inside] = np.frombuffer(b"".join(pieces), np.uint8)
        ids = np.full((count, width + 1), -1, np.int64)  # the last column stands for "no neighbour"
        ids[:, :width][inside] = self.byte_ids[raw[inside]]
        following = np.where(inside, np.arange(1, width + 1), width)
        following[rows, lengths - 1] = width
        before = np.tile(np.arange(-1, width), (count, 1))

        tree = np.full((count, 2 * width), NO_PAIR, np.int32)
        tree[:, width:-1] = np.where(inside[:, 1:], self.byte_pairs[raw[:, :-1], raw[:, 1:]], NO_PAIR)
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])

        def update(row: np.ndarray, leaf: np.ndarray, rank: np.ndarray | np.int32) -> None:
            node = leaf + width
            tree[row, node] = rank
            for _ in range(width.bit_length() - 1):
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        active = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(active):
            best = tree[active, 1]
            node = np.ones(len(active), np.int64)
            for _ in range(width.bit_length() - 1):  # down to the leftmost leaf with the root's rank
                node *= 2
                node += tree[active, node] != best
            at = node - width
            gone = following[active, at]
            after = following[active, gone]
            ids[active, at] = best
            ids[active, gone] = -1
            following[active, at] = after
            before[active, after] = at
            update(active, gone, NO_PAIR)
            update(active, at, self.pair_rank(ids[active, at], ids[active, after]))
            left = before[active, at]
            has_left = left >= 0
            row, left = active[has_left], left[has_left]
            update(row, left, self.pair_rank(ids[row, left], ids[row, at[has_left]]))
            active = active[tree[active, 1] != NO_PAIR]

        alive = ids[:, :width] >= 0
        packed = ids[:, :width][alive].astype("<u4").tobytes()
        ends = np.cumsum(alive.sum(axis=1)) * 4
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge_long(self, piece: bytes) -> bytes:
        """Packed ids of one long piece: the same tree in plain lists, which suit single updates."""
        size, none, pairs = len(piece), int(NO_PAIR), self.pairs
        width = 1 << (size - 1).bit_length()
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        following, before = [*range(1, size + 1)], [*range(-1, size)]
        tree = [none] * (2 * width)
        tree[width : width + size - 1] = self.byte_pairs[[*piece[:-1]], [*piece[1:]]].tolist()
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(leaf: int) -> None:
            after = following[leaf]
            node = leaf + width
            alive = ids[leaf] >= 0 and after < size
            tree[node] = pairs.get(ids[leaf] << 32 | ids[after], none) if alive else none
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] != none:
            node = 1
            while node < width:
                node = 2 * node + (tree[2 * node] != tree[1])
            at = node - width
            gone = following[at]
            ids[at], ids[gone] = tree[1], -1
            following[at] = following[gone]
            before[following[at]] = at
            update(gone)
            update(at)
            if before[at] >= 0:
                update(before[at])
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def learn(self, pieces: Iterable[str]) -> None:
        """Add the ids of new pieces to those remembered."""
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            raw = piece.encode()
            whole = self.ranks.get(raw)
            if whole is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            elif len(raw) > LONG_PIECE:
                self.known[piece] = self.merge_long(raw)
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append(piece)
        for width, group in by_width.items():
            step = BLOCK_LEAVES // width
            for start in range(0, len(group), step):
                part = group[start : start + step]
                self.known.update(zip(part, self.merge_block([p.encode() for p in part], width)))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as packed little-endian unsigned 32-bit integers."""
        if len(self.known) > self.remember:
            self.known.clear()
        cut = [self.findall(text) for text in texts]
        self.learn(set().union(*cut).difference(self.known))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        ids = np.frombuffer(packed, "<u4")
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.flat[np.arange(sizes.sum()) + np.repeat(shift, sizes)].tobytes()


_VOCABULARIES: dict[bytes, BytePairs] = {}


def vocabulary(rank_lines: bytes) -> BytePairs:
    """The worker's one copy of a vocabulary."""
    key = hashlib.sha256(rank_lines).digest()
    if key not in _VOCABULARIES:
        _VOCABULARIES[key] = BytePairs(rank_lines)
    return _VOCABULARIES[key]


_ENCODED = pa.schema([("id", pa.int64()), ("token_ids", pa.binary())])


def _encode(batches: Iterator[pa.RecordBatch], rank_lines: bytes) -> Iterator[pa.RecordBatch]:
    pairs = vocabulary(rank_lines)
    for part in batches:
        keys, texts, start, held = part.column(0), part.column(1), 0, 0
        sizes = pc.fill_null(pc.utf8_length(texts), 0).to_pylist()
        for end, size in enumerate(sizes, 1):
            held += size
            if held >= CHUNK_CHARS or end == len(sizes):
                chunk = [text or "" for text in texts.slice(start, end - start).to_pylist()]
                yield batch({"id": keys.slice(start, end - start), "token_ids": pairs.encode_all(chunk)}, _ENCODED)
                start, held = end, 0


def _decode(batches: Iterator[pa.RecordBatch], rank_lines: bytes) -> Iterator[pa.RecordBatch]:
    pairs = vocabulary(rank_lines)
    for part in batches:
        decoded = [pairs.decode(ids.as_py() or b"") for ids in part.column("token_ids")]
        yield part.append_column("decoded", pa.array(decoded, pa.binary()))


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content, sent along with the tasks (under 1 MB for 50,000 tokens)."""
    with open(path or default_ranks_path(), "rb") as file:
        return file.read()


def encode(docs: DataFrame, rank_lines: bytes, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``token_ids`` of every row: its whole text as packed little-endian 32-bit ids.

    Strings that look like special tokens are ordinary text. A null or empty
    text has no ids. Rows with a null or repeated id are returned like any
    other; other columns are ignored. There is no shuffle.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(lambda part: _encode(part, rank_lines), "id long, token_ids binary").toDF(
        id_col, "token_ids"
    )


def decode(encoded: DataFrame, rank_lines: bytes) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that ``token_ids`` stand for (a null stands for none)."""
    fields = ", ".join(f"`{name}` {kind}" for name, kind in encoded.drop("decoded").dtypes)
    return encoded.drop("decoded").mapInArrow(lambda part: _decode(part, rank_lines), f"{fields}, decoded binary")
