"""Whole Arrow batches of texts as numpy arrays: words, their hashes, and rolling hashes.

Texts are cut into pieces of a few megabytes (always whole texts), so memory stays bounded
however many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def pieces(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, UTF-8 bytes, offsets)`` for runs of rows of about ``most`` bytes.

    Null texts count as empty. ``offsets`` has one more entry than there are rows.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + most, "right")) - 1)
        yield row, end, data[ends[row] : ends[end]], ends[row : end + 1] - ends[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@cache
def _powers(base: int, log2: int) -> np.ndarray:
    out = np.full(1 << log2, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    return _powers(base, max(20, int(n).bit_length()))[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; :func:`span_hashes` takes any span's hash from them."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span ``[start, end)``."""
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(sums))[starts])


def byte_table(separators: bytes) -> np.ndarray:
    """For each byte of UTF-8 its lower-cased form plus one, or 0 where it separates words."""
    table = np.arange(1, 257).astype(np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(hashes, starts, ends, offsets)``: the words of each text, as ``table`` separates them.

    Starts and ends are positions in ``data``; the new offsets count words.
    """
    low = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = low > 0
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starts[cuts] |= inside[1:-1][cuts]
    ends[cuts - 1] |= inside[1:-1][cuts - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return span_hashes(prefix_sums(low), first, last), first, last, np.searchsorted(first, offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring words; texts must be told apart by the caller."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + hashes[k : k + n]
    return mix(out)
