"""Words of a text as 64-bit hashes, for jobs that compare runs of words.

Words are the maximal runs of bytes other than space, tab, line feed,
vertical tab, form feed and carriage return, which is what ``bytes.split``
without an argument gives. Equal hashes are taken as equal words: among 10^9
distinct runs the chance of any collision is about 3 %.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 16 * 1024 * 1024


class WordHashes(dict):
    """Hash of each word, computed once per worker; emptied when it holds ``limit`` words."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def small_batches(spark: SparkSession) -> None:
    """Hold Arrow batches to a few MB, so that very long texts never fill a Python worker."""
    size = spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
    if size > BATCH_BYTES:
        spark.conf.set(BATCH_BYTES_KEY, str(BATCH_BYTES))


def raw_texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null is an empty text."""
    for value in column.cast(pa.binary() if column.type == pa.string() else pa.large_binary()):
        yield value.as_py() or b""


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalising step of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words, in order; empty if there are fewer."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for k in range(1, width):
        total *= MULTIPLIER
        total += hashes[k : k + count]
    return mixed(total)


def batch(columns: dict[str, Iterable], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)
