"""Quality scores by a small convolutional network over the bytes of a text.

A text is cut into chunks of ``CHUNK`` bytes that overlap by a filter's width
less one, so every run of ``WIDTH`` bytes of the whole text lies in a chunk.
Each filter takes its strongest response in every chunk; the mean and the
maximum of these over the chunks are combined into the chance that the text is
good. Filters and weights are learned together by gradient descent in NumPy.

Null texts count as empty, and an empty text as a few zero bytes, which also
mark the end of any text. If the examples are not of both kinds, every score is
the share of good ones (1 without examples). Equal texts have equal scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.word_hashing import slices_by_bytes, text_bytes

WIDTH, FILTERS, CHUNK = 8, 16, 256
#: Labelled texts of each kind that the network is fitted on at most, and chunks of each, evenly spread.
#: Scoring always covers every chunk.
MOST_EXAMPLES, MOST_CHUNKS = 1024, 16
STEPS, TEXTS_PER_STEP = 240, 64
#: Chunks that a task works on at once.
CHUNKS_AT_ONCE = 512


class ByteNetwork(NamedTuple):
    filters: np.ndarray
    """Response of each filter to each byte value at each place of its width."""
    weights: np.ndarray
    bias: float


def chunk_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every chunk, and the offsets of each text's chunks; every text has one."""
    counts = np.maximum(-(-np.diff(offsets) // CHUNK), 1)
    of_text = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(of_text[-1]) - np.repeat(of_text[:-1], counts)
    return np.repeat(offsets[:-1], counts) + CHUNK * place, of_text


def chunk_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row of bytes for each chunk, with zeros after the text's end."""
    at = starts[:, None] + np.arange(CHUNK + WIDTH - 1)
    inside = at < ends[:, None]
    return np.append(data, np.uint8(0))[np.where(inside, at, len(data))]


def responses(filters: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Response of every filter at every place of every chunk."""
    total = filters[0][chunks[:, :CHUNK]]
    for i in range(1, WIDTH):
        total += filters[i][chunks[:, i:i + CHUNK]]
    return total


def pooled(strongest: np.ndarray, of_text: np.ndarray) -> np.ndarray:
    """Mean and maximum over each text's chunks."""
    starts = of_text[:-1]
    return np.hstack([np.add.reduceat(strongest, starts, 0) / np.diff(of_text)[:, None],
                      np.maximum.reduceat(strongest, starts, 0)])


def chance(model: ByteNetwork, features: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, this adds each row up the same way whatever rows are beside it.
    return 1 / (1 + np.exp(-np.clip((features * model.weights).sum(1) + model.bias, -30, 30)))


def _sampled_chunks(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """At most ``MOST_CHUNKS`` chunks of every text, one after the other."""
    for column in columns:
        rows = []
        for part in slices_by_bytes(column):
            data, offsets = text_bytes(part)
            starts, of_text = chunk_starts(offsets)
            for i, end in enumerate(offsets[1:]):
                own = starts[of_text[i]:of_text[i + 1]]
                own = own[np.unique(np.linspace(0, len(own) - 1, MOST_CHUNKS).astype(int))]
                rows.append(chunk_bytes(data, own, np.full(len(own), end)).tobytes())
        yield pa.array(rows, pa.binary())


def fit(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Learns from the texts of ``docs`` (id, text) that ``labels`` (id, good: 1 or 0) name.

    Only ids of labels are compared and sorted; the texts of those chosen are
    then found by a join with this short list. An id with several labels is
    good if all say so.
    """
    labels = labels.where("id is not null and good is not null").groupBy("id").agg(F.min("good").alias("good"))
    n_all, n_good = labels.agg(F.count("*"), F.count_if(F.col("good") == 1)).first()
    if n_good in (0, n_all):
        share = n_good / n_all if n_all else 1.0
        return ByteNetwork(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(2 * FILTERS), 30.0 if share else -30.0)

    def sampled(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _sampled_chunks(column)

    chosen = [labels.where(F.col("good") == kind).orderBy(F.xxhash64("id"), "id").limit(MOST_EXAMPLES) for kind in (0, 1)]
    texts = docs.select("id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "id")
    # An id may stand for many rows of docs, so the rows are limited again.
    order = [F.xxhash64("id", "text"), F.col("id")]
    sample = [r for kind in (0, 1) for r in texts.where(F.col("good") == kind).orderBy(*order).limit(MOST_EXAMPLES)
              .select("good", F.arrow_udf(sampled, "binary")("text").alias("chunks")).collect()]
    chunks = [np.frombuffer(r["chunks"], np.uint8).reshape(-1, CHUNK + WIDTH - 1) for r in sample]
    return train(chunks, np.array([r["good"] for r in sample], float), n_good / n_all)


def train(texts: list[np.ndarray], good: np.ndarray, share: float, rate: float = 0.02) -> ByteNetwork:
    """Fits a network to the chunks of labelled texts, which count so that ``share`` of them is good."""
    if not len(good) or good.min() == good.max():
        return ByteNetwork(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(2 * FILTERS), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(1)
    importance = np.where(good == 1, share / good.mean(), (1 - share) / (1 - good.mean()))
    filters = rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
    weights = np.append(rng.normal(0, 0.3, 2 * FILTERS), 0.0)
    averages = [np.zeros((2, *p.shape)) for p in (filters, weights)]
    for step in range(1, STEPS + 1):
        picked = rng.permutation(len(good))[:TEXTS_PER_STEP]
        of_text = np.concatenate([[0], np.cumsum([len(texts[i]) for i in picked])])
        chunks = np.concatenate([texts[i] for i in picked])
        response = responses(filters, chunks)
        place = response.argmax(1)
        strongest = np.tanh(np.take_along_axis(response, place[:, None], 1)[:, 0])
        features = pooled(strongest, of_text)
        model = ByteNetwork(filters, weights[:-1], weights[-1])
        error = (chance(model, features) - good[picked]) * importance[picked] / len(picked)
        # Only the place of a filter's strongest response in a chunk is changed.
        text = np.repeat(np.arange(len(picked)), np.diff(of_text))
        by_feature = error[:, None] * weights[:-1]
        mean, top = by_feature[:, :FILTERS], by_feature[:, FILTERS:]
        slope = (mean / np.diff(of_text)[:, None])[text] + top[text] * (strongest == features[text, FILTERS:])
        slope *= 1 - strongest ** 2
        by_byte = np.zeros(filters.shape)
        for i in range(WIDTH):
            np.add.at(by_byte[i], (np.take_along_axis(chunks, place + i, 1), np.arange(FILTERS)), slope)
        by_weight = np.append(error @ features, error.sum()) + 1e-4 * weights
        for value, gradient, (first, second) in zip((filters, weights), (by_byte, by_weight), averages):
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient ** 2 - second)
            value -= (rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)).astype(value.dtype)
    return ByteNetwork(filters, weights[:-1], float(weights[-1]))


def score_slice(model: ByteNetwork, texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    starts, of_text = chunk_starts(offsets)
    ends = np.repeat(offsets[1:], np.diff(of_text))
    strongest = [responses(model.filters, chunk_bytes(data, starts[i:i + CHUNKS_AT_ONCE], ends[i:i + CHUNKS_AT_ONCE])).max(1)
                 for i in range(0, len(starts), CHUNKS_AT_ONCE)]
    return chance(model, pooled(np.tanh(np.concatenate(strongest)), of_text))


def scorer(model: ByteNetwork) -> Callable[..., Column]:
    """A function of a text column that gives the chance that the text is good, 0 to 1."""
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(np.concatenate([np.zeros(0), *(score_slice(model, part) for part in slices_by_bytes(column))]))
    return F.arrow_udf(score, "double")
