"""Tokens per section of a text, from one encoding of the whole text.

Encoding sections one by one would give other tokens than the whole text has.
Here each document is encoded once; the tokens' lengths give their character
spans, and the spans are joined with the sections' intervals. A token that
crosses a boundary belongs to the section with more of its characters, and to
the earlier one if they are equal, so the counts add up to the document's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.byte_bpe import vocabulary
from touchline.llm.words import batch, small_batches

CHUNK = 500

_COUNTS = pa.schema(
    [("id", pa.int64()), ("section", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.int64())]
)


def attribute(starts: np.ndarray, token_ends: np.ndarray) -> np.ndarray:
    """Tokens of each section; sections begin at ``starts`` (from 0 on) and each ends where the next begins."""
    token_starts = np.append(0, token_ends[:-1])
    first = np.searchsorted(starts, token_starts, "right") - 1
    last = np.searchsorted(starts, np.maximum(token_ends - 1, token_starts), "right") - 1
    owner = first.copy()
    for k in np.flatnonzero(first != last):
        cuts = np.clip(np.append(starts[first[k] : last[k] + 1], token_ends[k]), token_starts[k], token_ends[k])
        owner[k] = first[k] + np.diff(cuts).argmax()
    return np.bincount(owner, minlength=len(starts))


def _count(batches: Iterator[pa.RecordBatch], rank_lines: bytes) -> Iterator[pa.RecordBatch]:
    pairs = vocabulary(rank_lines)
    for part in batches:
        for begin in range(0, part.num_rows, CHUNK):
            keys, texts = (part.column(k).slice(begin, CHUNK).to_pylist() for k in (0, 1))
            texts = [text or "" for text in texts]
            columns: list[list[np.ndarray]] = [[] for _ in _COUNTS]
            for key, text, packed in zip(keys, texts, pairs.encode_all(texts)):
                raw = np.frombuffer(text.encode(), np.uint8)
                chars = np.append(0, np.cumsum((raw & 0xC0) != 0x80))  # characters begun before each byte
                starts = np.append(0, chars[np.flatnonzero(raw == 10) + 1])
                starts = starts[: -1 if len(starts) > 1 and starts[-1] == len(text) else None]
                ends = chars[np.cumsum(pairs.sizes[np.frombuffer(packed, "<u4")])] if packed else np.empty(0, np.int64)
                count = attribute(starts, ends) if len(ends) else np.zeros(1, np.int64)
                size = len(starts)
                row = (np.full(size, -1 if key is None else key), np.arange(size), starts, np.append(starts[1:], len(text)), count)
                for column, values in zip(columns, row):
                    column.append(values)
            out = batch({f.name: np.concatenate(c) for f, c in zip(_COUNTS, columns)}, _COUNTS)
            if None in keys:
                missing = np.repeat([key is None for key in keys], [len(c) for c in columns[0]])
                out = out.set_column(0, "id", pa.array(np.concatenate(columns[0]), pa.int64(), mask=missing))
            yield out


def section_token_counts(
    docs: DataFrame, rank_lines: bytes, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token count of every line of every document.

    Returns ``id_col``, ``section`` (line number from 0), ``start`` and
    ``end`` (characters, end exclusive, line feed included) and ``n_tokens``.
    A null or empty text is one section without tokens. Null and repeated ids
    are returned like any other; other columns are ignored. No shuffle.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, section int, start long, end long, n_tokens long"
    return texts.mapInArrow(lambda part: _count(part, rank_lines), schema).withColumnRenamed("id", id_col)
