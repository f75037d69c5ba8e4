"""Words of many texts at once, as positions and hashes in NumPy arrays.

A word is a run of anything but ASCII white space.  Texts are scanned as the
UTF-8 bytes that Arrow already holds, a bounded block of rows at a time; a
text longer than the block is scanned alone.  Null counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scanning takes several 64-bit numbers of memory for each byte.
BLOCK_BYTES = 1 << 18
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, length: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(length, base)]), dtype=np.uint64)


_tables: dict[str, np.ndarray] = {}


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, computed once per worker."""
    if not _tables or len(_tables["base"]) <= length:
        size = max(length, BLOCK_BYTES)
        _tables.update(base=_powers(BASE, size), inverse=_powers(INVERSE, size))
    return _tables["base"], _tables["inverse"]


@dataclass
class Words:
    """Words of a block: byte spans, 64-bit hashes, and where each row begins."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether the row has them."""
        total = np.zeros(len(self.hashes), np.uint64)
        for k in range(size):
            weight = mix(np.array([k + 1], np.uint64))[0] | np.uint64(1)
            total[: max(len(total) - k, 0)] += self.hashes[k:] * weight
        row_end = np.repeat(self.first[1:], np.diff(self.first))
        return mix(total), np.arange(len(total)) + size <= row_end


def scan(data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    if lower:
        data = LOWER[data]
    word = IS_WORD[data]
    begins, closes = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    begins[filled] = word[filled]
    last = filled[1:] - 1
    closes[last] = word[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    base, inverse = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * base[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def blocks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """Scan a column block by block; yields each block's first row and words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, ends, content = texts.buffers()
    offsets = np.frombuffer(ends, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1
        to = min(max(to, at + 1), len(texts))
        part = offsets[at : to + 1]
        yield at, scan(data[part[0] : part[-1]], part - part[0], lower)
        at = to
