"""Words, shingles and other text helpers that run inside tasks, on UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_MIX1, _MIX2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(33)


def utf8(column: str | Column) -> Column:
    """The text as UTF-8 bytes, so that tasks need not decode it; null stays null."""
    return F.col(column).cast("binary") if isinstance(column, str) else column.cast("binary")


def lower_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case and all other characters as they are."""
    return text.lower().split() if text else []


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order is as good as random."""
    values = (values ^ (values >> _SHIFT)) * _MIX1
    values = (values ^ (values >> _SHIFT)) * _MIX2
    return values ^ (values >> _SHIFT)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words; of all words as one run if there are fewer."""
    words = lower_words(text)
    if not words:
        return np.empty(0, np.int64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<u8")
    size = min(width, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        runs = mixed(runs + hashes[k : len(hashes) - size + 1 + k])
    return np.unique(runs.view(np.int64))


def rows_of(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """The rows of Arrow batches, a few at a time, so that long texts don't pile up as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield from zip(*(part.column(c).to_pylist() for c in columns), strict=True)
