"""Document fingerprints by one-permutation MinHash, and their likeness.

Every five-word shingle is hashed once; its top bits choose one of ``BINS``
bins and the rest compete for the bin's minimum. A bin that stays empty copies
the bin that a fixed random walk, the same for every document, reaches first
(optimal densification), which keeps the chance of agreement equal to the
Jaccard similarity. Only the low ``BITS`` bits of each bin are kept, as
hexadecimal text; ``likeness`` takes out the agreements that chance adds.

Null counts as an empty text. Texts of fewer than five words have one shingle
of all their words, so empty texts are alike and unlike all others. Equal
texts have equal fingerprints, in every run and on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.llm.word_hashing import WordHasher, mix, slices_by_bytes, text_bytes

BINS = 256
BITS = 8
SHINGLE_WORDS = 5


def densify(filled: np.ndarray, walks: np.ndarray) -> np.ndarray:
    """For each row and bin the bin to copy from: itself if filled, else the first
    filled one on the bin's own walk. Every row has a filled bin, and every walk
    visits every bin."""
    source = np.where(filled, np.arange(filled.shape[1]), -1)
    row, empty = np.nonzero(~filled)
    at, steps = 0, 4
    while len(row):
        to = walks[empty, at:at + steps]
        hits = filled[row[:, None], to]
        first = hits.argmax(1)
        found = hits[np.arange(len(row)), first]
        source[row[found], empty[found]] = to[found, first[found]]
        row, empty = row[~found], empty[~found]
        at, steps = at + steps, min(64, 2 * steps)
    return source


def random_walks() -> np.ndarray:
    """For each bin, random bins with repetition, then every bin once."""
    bins = np.arange(BINS, dtype=np.uint64)[:, None]
    steps = mix(bins * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, 8 * BINS + 1, dtype=np.uint64))
    last = np.tile(np.arange(BINS, dtype=np.uint64), (BINS, 1))
    return np.hstack([steps % np.uint64(BINS), last]).astype(np.int16)


def sketch(hasher: WordHasher, walks: np.ndarray, texts: pa.Array) -> np.ndarray:
    """The low bits of every bin: a row of ``BINS`` bytes for each text."""
    shingles, row = hasher.shingles(*text_bytes(texts), SHINGLE_WORDS)
    bins = np.full((len(texts), BINS), np.iinfo(np.uint64).max)
    which = (shingles >> np.uint64(56)).astype(np.int64)
    np.minimum.at(bins.ravel(), row * BINS + which, shingles)
    source = densify(bins != np.iinfo(np.uint64).max, walks)
    kept = mix(np.take_along_axis(bins, source, 1)) & np.uint64((1 << BITS) - 1)
    return kept.astype(np.uint8)


def _fingerprints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hasher, walks = WordHasher(), random_walks()
    for column in columns:
        yield pa.array([row.tobytes().hex() for part in slices_by_bytes(column)
                        for row in sketch(hasher, walks, part)], pa.string())


def fingerprint() -> Callable[..., Column]:
    """A function of a text column that gives each text's fingerprint."""
    def fingerprints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _fingerprints(columns)
    return F.arrow_udf(fingerprints, "string")


def likeness() -> Callable[..., Column]:
    """A function of two fingerprints that estimates the share of shingles in common, 0 to 1.

    Unrelated bins agree with a chance of 1 in 2**BITS, which is subtracted.
    Null if a fingerprint is null.
    """
    chance = 2.0 ** -BITS

    def alike(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in columns:
            known = np.asarray(pc.and_(a.is_valid(), b.is_valid()))
            x, y = (np.frombuffer("".join(c.fill_null("0" * (BINS * BITS // 4)).to_pylist()).encode(), np.uint8)
                    .reshape(len(c), BINS, BITS // 4) for c in (a, b))
            equal = (x == y).all(2).mean(1)
            yield pa.array(np.clip((equal - chance) / (1 - chance), 0, 1), mask=~known)
    return F.arrow_udf(alike, "double")
