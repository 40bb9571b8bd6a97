"""Vectorised words: numpy arrays of word places and hashes straight from Arrow text buffers.

A word is a maximal run of word bytes. All separators are ASCII, so a UTF-8
text can be cut byte by byte without decoding it. A word's hash is a 64-bit
polynomial over its lower-cased bytes, taken from one prefix sum over a whole
block of texts, so no Python code runs per word or per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUN_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_table(is_word) -> np.ndarray:
    """For each byte the value it adds to a hash, 0 for separators; A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)
    values[65:91] = values[97:123]
    return np.where([is_word(b) for b in range(256)], values, np.uint64(0))


# Letters, digits and everything beyond ASCII.
ALNUM = _byte_table(lambda b: b >= 128 or chr(b).isalnum())
# Everything but white space.
NON_SPACE = _byte_table(lambda b: b not in (32, 9, 10, 11, 12, 13))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: np.uint64) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return series(_BASE), series(_BASE_INVERSE)


@dataclass
class Block:
    """The words of texts `first` to `last` of a column; word w of text r has offsets[r] <= w < offsets[r + 1]."""

    first: int
    last: int
    data: np.ndarray  # the texts' bytes
    bounds: np.ndarray  # byte offsets of the texts in `data`
    offsets: np.ndarray
    starts: np.ndarray  # byte places of the words
    ends: np.ndarray
    hashes: np.ndarray
    _sums: np.ndarray

    def texts(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(self.last - self.first), np.diff(self.offsets))

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hashes of the words' first `size` bytes; 0 for words no longer than that."""
        inverse = _powers(_capacity(len(self.data)))[1]
        longer = self.ends - self.starts > size
        till = np.where(longer, self.starts + size, self.starts)
        return np.where(longer, mix((self._sums[till] - self._sums[self.starts]) * inverse[self.starts] + np.uint64(size)), np.uint64(0))

    def part_hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the `size` bytes from each of the places `starts`; equal to a word's hash if they are that word."""
        inverse = _powers(_capacity(len(self.data)))[1]
        return mix((self._sums[starts + size] - self._sums[starts]) * inverse[starts])

    def strings(self, words: np.ndarray) -> pa.Array:
        """The words with these numbers, A-Z as a-z."""
        sizes = (self.ends - self.starts)[words]
        data = self.data[spread(self.starts[words], sizes)[1]]
        data = np.where((data >= 65) & (data < 91), data + 32, data).astype(np.uint8)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.StringArray.from_buffers(len(words), pa.py_buffer(offsets), pa.py_buffer(data))

    def shingles(self, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """(text offsets, hashes) of runs of `size` words; a shorter text that has words is one run."""
        h, n = self.hashes, np.diff(self.offsets)
        runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        out = np.concatenate([[0], np.cumsum(runs)])
        text = np.repeat(np.arange(len(n)), runs)
        at = np.arange(out[-1]) - out[text] + self.offsets[text]
        left = self.offsets[text + 1] - at
        total = np.zeros(len(at), np.uint64)
        whole = left >= size
        total[whole] = _run_sums(h, size)[at[whole]]
        short = np.flatnonzero(~whole)
        at, left = at[short], left[short]
        for k in range(size if len(short) else 0):
            word = h[np.minimum(at + k, len(h) - 1)]
            total[short] = total[short] * _RUN_BASE + np.where(left > k, word, np.uint64(0))
        return out, mix(total)


def _run_sums(h: np.ndarray, size: int) -> np.ndarray:
    """Polynomials over `size` values from every place of `h`, put together from those over half as many."""
    total, width = h, 1
    for bit in f"{size:b}"[1:]:
        total = total[:-width] * np.uint64(pow(int(_RUN_BASE), width, 1 << 64)) + total[width:]
        width *= 2
        if bit == "1":
            total = total[:-1] * _RUN_BASE + h[width:]
            width += 1
    return total


def _capacity(size: int) -> int:
    """Powers are kept for a few sizes only."""
    return max(2 * BLOCK_BYTES, 1 << int(size).bit_length())


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string column; nulls are empty texts."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return bounds, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def blocks(column: pa.Array, table: np.ndarray = ALNUM, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column's texts into words, block by block."""
    if not len(column):
        return
    bounds, data = text_buffers(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1)
        yield _block(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first], first, last, table)
        first = last


def _block(data: np.ndarray, bounds: np.ndarray, first: int, last: int, table: np.ndarray) -> Block:
    size = len(data)
    powers, inverse = _powers(_capacity(size))
    values = table[data]
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = values != 0
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < size)]  # words end where their text ends
    begins[edges] = inside[1:-1][edges]
    finishes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values * powers[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Block(first, last, data, bounds, np.searchsorted(starts, bounds), starts, ends, hashes, sums)


def place_in(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of every value in the sorted `keys`, or -1."""
    if not len(keys):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, at, -1)


class HashSet:
    """Fast membership of 64-bit hashes: a bit table turns most values away before the exact search."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.unique(keys)
        self._shift = np.uint64(64 - max(16, int(len(self.keys)).bit_length() + 4))
        self._seen = np.zeros(1 << (64 - int(self._shift)), bool)
        self._seen[(self.keys >> self._shift).astype(np.int64)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places in `values` that hold a key, that key's place in `keys`)."""
        maybe = np.flatnonzero(self._seen[(values >> self._shift).astype(np.int64)])
        key = place_in(self.keys, values[maybe])
        return maybe[key >= 0], key[key >= 0]


def spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unroll ranges: (number of the range, place) for every place of [start, start + count)."""
    which = np.repeat(np.arange(len(counts)), counts)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[which]
