"""Helpers for Arrow tasks over text columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

MAX_KNOWN_WORDS = 2_000_000


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 8_000_000):
    """Cut an Arrow batch into row ranges of about ``max_bytes`` of one column; yields (rows, list of bytes)."""
    data = batch.column(column).cast(pa.binary())
    start, size = 0, 0
    lengths = [0 if v is None else v for v in pa.compute.binary_length(data).to_pylist()]
    for i, n in enumerate(lengths):
        size += n
        if size >= max_bytes or i == len(lengths) - 1:
            count = i + 1 - start
            yield batch.slice(start, count), [v or b"" for v in data.slice(start, count).to_pylist()]
            start, size = i + 1, 0


class WordHashes(dict):
    """64-bit hash of each word, equal to Spark's ``xxhash64``, remembered for repeated words up to a bound on memory."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word, 42)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
