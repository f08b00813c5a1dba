"""Words, pieces and their hashes for whole columns of text, in NumPy.

Operators that look at every word of a corpus receive Arrow batches inside
Spark tasks.  The helpers here cut a batch into blocks of bounded size and
find and hash all words of a block at once, so that no Python code runs per
word.  Text is UTF-8; word classes are tables over byte values, in which
every byte of a non-ASCII character counts as a letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
"""Text handled at once; a longer document makes a block of its own."""

_BYTE = np.arange(256)
NOT_SPACE = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))
"""Words between ASCII white space."""
ALPHANUMERIC = (
    ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE >= 0x41) & (_BYTE <= 0x5A)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80)
)
"""Words of ASCII letters, digits and all other characters above ASCII."""
LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)
"""Byte table that lower-cases A to Z and leaves everything else."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SALTS = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_powers = {}


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    """base**0 .. base**(size - 1) modulo 2**64, grown when a longer block comes."""
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 16 * BLOCK_BYTES:
            _powers[name] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Block:
    """Some documents of a batch: their bytes end to end."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def hasher(self, lower: bool = False):
        """A function that hashes byte ranges [start, end) of the block."""
        salts = _SALTS[LOWER] if lower else _SALTS
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(salts[self.data] * _power_table("up", _BASE, len(self.data)), out=sums[1:])
        down = _power_table("down", _BASE_INVERSE, len(self.data) + 1)
        return lambda start, end: mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))

    def words(self, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and for each document the
        number of words before it (one value more than documents)."""
        inside = is_word[self.data]
        before = np.empty(len(inside) + 1, bool)
        before[0], before[1:] = False, inside
        before[self.offsets] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        after = np.empty(len(inside) + 1, bool)
        after[-1], after[:-1] = False, inside
        after[self.offsets] = False
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def blocks(texts: pa.Array, size: int | None = None) -> Iterator[Block]:
    """Cut a column of text into blocks; null counts as empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + (size or BLOCK_BYTES), "right")) - 1)
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive word hashes, document borders ignored."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * _BASE + hashes[k : k + count]
    return mix(total)


def inside_rows(bounds: np.ndarray, width: int) -> np.ndarray:
    """Which window starts lie with all their words in one document."""
    total = int(bounds[-1])
    rest = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(total)
    return (rest >= width)[: max(0, total - width + 1)]


def covered(starts: np.ndarray, widths: np.ndarray | int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window that begins at one of ``starts``."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + widths, -1)
    return np.cumsum(change[:-1]) > 0


def sums_before(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values before each border."""
    return np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[bounds]


def sums_by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values that belong to each document."""
    return np.diff(sums_before(values, bounds))


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The words of each document with one space between them."""
    sizes = ends - starts + 1
    stops = np.cumsum(sizes)
    source = np.arange(int(stops[-1]) if len(stops) else 0) - np.repeat(stops - sizes - starts, sizes)
    out = data[np.minimum(source, max(0, len(data) - 1))] if len(source) else data[:0].copy()
    out[stops - 1] = 0x20
    stops = np.concatenate(([0], stops))[bounds].tolist()
    whole = out.tobytes()
    return [whole[low : max(low, high - 1)].decode("utf-8", "replace") for low, high in zip(stops[:-1], stops[1:], strict=True)]
