"""Word and n-gram fingerprints of whole texts, for use inside Arrow-batched tasks.

Words are runs of bytes other than the ASCII white space characters (space, tab, line
feed, vertical tab, form feed, carriage return); Unicode spaces belong to words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts as UTF-8 bytes; NULL becomes an empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.large_binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for every word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of a sequence from the hashes of its two parts."""
    return mix(left * _ODD + (right ^ (right >> np.uint64(33))))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` consecutive word hashes; empty when there are fewer.

    Runs of 1, 2, 4, ... words are hashed by joining halves, and ``n`` is put together
    from those lengths, so the cost per word grows with the logarithm of ``n``.
    """
    if len(words) < n:
        return words[:0]
    power, size, whole, length = words, 1, None, 0
    while True:
        if n & size:
            if whole is None:
                whole = power
            else:
                count = len(words) - length - size + 1
                whole = join_hashes(whole[:count], power[length:length + count])
            length += size
        if length == n:
            return whole
        power = join_hashes(power[:-size], power[size:])
        size *= 2
