"""Words and word-sequence hashes of many texts at once, as numpy arrays.

A word is a run of characters other than the space and the five ASCII control
characters from tab to carriage return. All functions work on the UTF-8 bytes
of a column of texts, so that a task spends its time in a few passes over one
array and not in a loop over words. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
"""Text taken at a time: the arrays of a slice need some tens of bytes for each byte of it."""

_RANDOM = np.random.default_rng(20_240_611)
_BYTE_CODES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASES = (np.uint64(0xD1342543DE82EF95), np.uint64(0xDA942042E4DD58B5))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


class Words(NamedTuple):
    """Words of a slice of texts: byte ranges in ``data`` and, for text i, words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``slice_bytes`` each, or one longer text."""
    offsets = text_buffers(column)[1]
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end
        row = end


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text in them."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def find_words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = _SPACE) -> Words:
    """Words of the texts between ``offsets``; none spans two texts. ``space`` marks the bytes that part words."""
    data = data[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    inside = ~space[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


@lru_cache(maxsize=2)
def _position_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte base and of its inverse modulo 2**64."""
    return _powers(_BYTE_BASE, count), _powers(pow(_BYTE_BASE, -1, 2**64), count)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """64-bit hash of each word's bytes: a polynomial hash read off running sums."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    size = len(words.data)
    powers, inverse = _position_powers(1 << size.bit_length())
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_CODES[words.data] * powers[:size], out=sums[1:])
    # The sum over a word holds its position as a common factor.
    return mix((sums[words.ends] - sums[words.starts]) * inverse[words.starts])


def hash_windows(word_hashes: np.ndarray, width: int, which: int = 0) -> np.ndarray:
    """Rolling hash of every ``width`` consecutive words, also of those that span two texts."""
    count = len(word_hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    base = _WORD_BASES[which]
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * base + word_hashes[k : k + count]
    return mix(total)


def read_words(words: Words, which: np.ndarray) -> pa.Array:
    """The words with the indices ``which`` as strings."""
    starts = words.starts[which]
    sizes = words.ends[which] - starts
    offsets = np.zeros(len(which) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    data = words.data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A to Z in lower case."""
    return _LOWER[data]
