"""Vectorized hashes of words and word shingles over Arrow string columns.

A word is a run of bytes other than ASCII white space. Words are hashed by a
polynomial over their bytes, taken from running sums over a whole block of
text, so the cost per byte is a few NumPy operations and no Python object is
made per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
#: An odd multiplier, and so one with an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit integers (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if column.offset or len(column.buffers()) < 3 or column.buffers()[2] is None:
        column = pa.concat_arrays([column, pa.array([""], pa.large_string())])[:len(column)]
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices_by_bytes(column: pa.Array, most: int = 1 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of about ``most`` bytes; a longer text has a slice of its own."""
    _, offsets = text_bytes(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield column[start:end]
        start = end


class WordHasher:
    """Tables for hashing words; build one in each task and reuse it.

    ``lower`` folds A-Z; ``plain`` ends words at ASCII punctuation too.
    """

    def __init__(self, lower: bool = False, plain: bool = False):
        self.is_word = np.ones(256, bool)
        self.is_word[[9, 10, 11, 12, 13, 32]] = False
        if plain:
            self.is_word[[i for i in range(128) if not chr(i).isalnum()]] = False
        byte = np.arange(256, dtype=np.uint64)
        if lower:
            byte[65:91] += np.uint64(32)
        self.codes = mix(byte + np.uint64(1))
        self.powers = self._powers(BASE)
        self.inverses = self._powers(pow(BASE, -1, 1 << 64))

    @staticmethod
    def _powers(base: int) -> np.ndarray:
        steps = np.full(BLOCK_BYTES + 1, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the offsets of each row's words."""
        inside = self.is_word[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = offsets[:-1] < offsets[1:]
        heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
        first[heads], last[tails] = inside[heads], inside[tails]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(starts, offsets)

    def hash_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span; spans come in order and within words.

        Spans longer than a block are hashed on their own, so that memory
        stays bounded however long a word is.
        """
        out = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            base = starts[at]
            end = int(np.searchsorted(ends, base + BLOCK_BYTES, "right"))
            if end <= at:
                digest = hashlib.blake2b(data[base:ends[at]].tobytes(), digest_size=8).digest()
                out[at] = int.from_bytes(digest, "little")
                at += 1
                continue
            block = data[base:ends[end - 1]]
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(self.codes[block] * self.powers[:len(block)], out=sums[1:])
            a, b = starts[at:end] - base, ends[at:end] - base
            out[at:end] = (sums[b] - sums[a]) * self.inverses[a]
            at = end
        return mix(out)

    def hash_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word, and the offsets of each row's words."""
        starts, ends, rows = self.words(data, offsets)
        return self.hash_spans(data, starts, ends), rows

    def shingles(self, data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every run of ``size`` words, and the row of each.

        A text of fewer words has one shingle of all its words, so every text
        has a shingle, and texts without words share theirs.
        """
        words, rows = self.hash_words(data, offsets)
        counts = np.diff(rows)
        n = np.maximum(counts - size + 1, 1)
        row = np.repeat(np.arange(len(n)), n)
        at = rows[:-1][row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        left = rows[1:][row] - at
        words = np.append(words, np.uint64(0))
        total = np.minimum(left, size).astype(np.uint64)
        for j in range(size):
            word = words[np.minimum(at + j, len(words) - 1)]
            total = total * np.uint64(BASE) + np.where(left > j, word, np.uint64(0))
        return mix(total), row
