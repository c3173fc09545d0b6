"""Vectorised text handling inside Spark tasks.

Texts arrive as Arrow string columns. They are cut into blocks of half a
megabyte of UTF-8 and handled as one numpy byte array per block, so the cost
per byte is a few array operations and the memory of a task does not depend on
the number of rows in a batch. Only a single text longer than a block makes a
larger block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 500_000

# White space that separates words: space, tab, line feed, vertical tab, form
# feed and carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Lower case for A-Z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}
_short_powers: dict[int, np.ndarray] = {}


def _short_power(base: int, count: int) -> np.ndarray:
    """1, base, base², ... modulo 2^32; kept for the next block."""
    known = _short_powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 16), base, dtype=np.uint32)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if len(known) <= 4 * BLOCK_BYTES:
            _short_powers[base] = known
    return known[:count]


@dataclass
class Block:
    """Some consecutive texts of a column: ``data[offsets[i]:offsets[i + 1]]``
    holds the UTF-8 bytes of row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks. Null counts as the empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size \
        else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(ends, ends[row] + block_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(texts))
        offsets = ends[row:last + 1]
        yield Block(row, data[offsets[0]:offsets[-1]], offsets - offsets[0])
        row = last


def word_spans(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first
    word (one more entry than texts)."""
    solid = ~WHITE[block.data]
    begins, closes = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(solid))]
    begins[edges] = solid[edges]
    closes[edges - 1] = solid[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, block.offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(base: int, count: int) -> np.ndarray:
    """1, base, base², ... modulo 2^64; kept for the next block."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        size = max(count, 1 << 16)
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:count]


class Spans:
    """Hashes of any span of a sequence of 64-bit values in constant time.

    The hash is a polynomial over the values, taken from prefix sums and
    shifted back to the span's start, so equal spans have equal hashes
    wherever they stand.
    """

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _power(_BASE, len(values)), out=self.sums[1:])
        self.back = _power(_INVERSE, len(values) + 1)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def rolling(self, length: int) -> np.ndarray:
        """The hash of every span of ``length`` values, by its start."""
        count = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:count]) * self.back[:count])


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return Spans(BYTE_VALUES[data]).hash(starts, ends)


# The same values in 32 bits, for hashes that need not tell a whole corpus apart.
_SHORT_BASE = 0x9E3779B1
_SHORT_INVERSE = pow(_SHORT_BASE, -1, 1 << 32)
SHORT_VALUES = (BYTE_VALUES >> np.uint64(32)).astype(np.uint32)


def short_word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each word's bytes, at a third of the cost."""
    sums = np.zeros(len(data) + 1, dtype=np.uint32)
    np.cumsum(SHORT_VALUES[data] * _short_power(_SHORT_BASE, len(data)), dtype=np.uint32, out=sums[1:])
    found = (sums[ends] - sums[starts]) * _short_power(_SHORT_INVERSE, len(data) + 1)[starts]
    found ^= found >> np.uint32(16)
    found *= np.uint32(0x7FEB352D)
    found ^= found >> np.uint32(15)
    return found * np.uint32(0x846CA68B)


def owner(bounds: np.ndarray) -> np.ndarray:
    """For runs that begin at ``bounds[i]`` and end at ``bounds[i + 1]``, the
    run of every element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
