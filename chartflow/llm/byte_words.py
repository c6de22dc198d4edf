"""Word hashes of many texts at once, from the bytes of an Arrow column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_POWERS = np.full(SLICE_BYTES, _BASE, dtype=np.uint64)
_POWERS[0] = 1
_POWERS = np.multiply.accumulate(_POWERS)


def powers(n: int, base: int = _BASE) -> np.ndarray:
    if base == _BASE and n <= len(_POWERS):
        return _POWERS[:n]
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over all bits of the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, and where each row begins in them; a null is an empty text."""
    texts = batch.column(column).fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[:offsets[-1]], offsets


def hash_words(normal: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words begin, and their 64-bit hashes.

    ``inside`` marks the bytes of words; a word also ends where one of
    ``starts`` begins. The hashes come from one running sum over all bytes: the
    sum over a word, divided by the weight of its first byte, doesn't depend on
    where the word stands.
    """
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[starts] = inside[starts]
    closes = np.zeros(len(normal) + 1, bool)
    closes[1:] = inside
    closes[1:-1] &= ~inside[1:]
    closes[starts] |= inside[starts - 1] & (starts > 0)
    first, end = np.flatnonzero(opens), np.flatnonzero(closes)
    running = np.zeros(len(normal) + 1, dtype=np.uint64)
    np.cumsum((normal.astype(np.uint64) + np.uint64(1)) * powers(len(normal)), out=running[1:])
    unscale = powers(len(normal), pow(_BASE, -1, 1 << 64))[first]
    return first, mixed((running[end] - running[first]) * unscale)
