"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic examples and unlabelled text are learned from. With the
share of toxic texts (the class prior) known, the risk on clean text is the
risk on unlabelled text less the prior times that on toxic text; when the
estimate falls below zero the model has begun to memorize, and the step is
reversed. The model is logistic over the presence of words and word beginnings,
restricted to those far more frequent in toxic examples than elsewhere.

Null texts count as empty. A text without any learned word gets the score of
clean text. Without toxic examples every score is the prior, or 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored
from ledgerflow.llm.word_hashing import WordHasher, mix, slices_by_bytes, text_bytes

FEATURE_BITS = 20
#: Bytes of the word beginnings that count besides whole words.
STEMS = (6, 7, 8)
#: Rows the classifier is fitted on at most (unlabelled: about as many).
MOST_TOXIC, MOST_UNLABELLED = 4096, 8192


class ToxicityModel(NamedTuple):
    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(hasher: WordHasher, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and rows of all words, then of all beginnings of each length."""
    data, offsets = text_bytes(texts)
    starts, ends, rows = hasher.words(data, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(rows))
    shift = np.uint64(64 - FEATURE_BITS)
    yield (hasher.hash_spans(data, starts, ends) >> shift).astype(np.int64), row
    for size in STEMS:
        long = ends - starts > size
        hashes = hasher.hash_spans(data, starts[long], starts[long] + size)
        yield (mix(hashes + np.uint64(size)) >> shift).astype(np.int64), row[long]


def _feature_lists() -> Callable[..., Column]:
    def lists(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(lower=True, plain=True)
        for column in columns:
            values, counts = [], []
            for part in slices_by_bytes(column):
                pairs = np.unique(np.concatenate([(row << FEATURE_BITS) | f for f, row in text_features(hasher, part)]))
                values.append(pairs & ((1 << FEATURE_BITS) - 1))
                counts.append(np.bincount(pairs >> FEATURE_BITS, minlength=len(part)))
            offsets = np.concatenate([[0], *counts]).cumsum()
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                           pa.array(np.concatenate([[], *values]).astype(np.int32)))
    return F.arrow_udf(lists, "array<int>")


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from ``docs`` (id, text), of which ``labels`` (id, toxic: 1 or 0) says which are toxic.

    An id with several labels is toxic if one of them says so. Confirmed clean
    ids serve only to estimate the prior. The model is fitted on about
    ``MOST_TOXIC`` toxic texts and ``MOST_UNLABELLED`` texts of any kind, chosen
    by hashes; only the short list of toxic ids is joined with the texts.
    """
    labels = labels.where("id is not null and toxic is not null").groupBy("id").agg(F.max("toxic").alias("toxic"))
    n_labelled, n_toxic = labels.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    if not n_toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -30.0)
    prior = min(0.9, n_toxic / n_labelled)
    docs = docs.select("id", "text").withColumn("order", F.xxhash64("id", "text"))
    toxic = labels.where("toxic = 1").orderBy(F.xxhash64("id"), "id").limit(MOST_TOXIC).select("id")
    # An id may stand for many rows of docs, so the rows are limited again.
    positive = docs.join(F.broadcast(toxic), "id").orderBy("order", "id").limit(MOST_TOXIC)
    chance = F.pmod("order", F.lit(1 << 30)) / (1 << 30)
    others = docs.where(chance * max(docs.count(), 1) < MOST_UNLABELLED)
    sample = stored(positive.select(F.lit(True).alias("positive"), "text").union(others.select(F.lit(False), "text"))
                    .select("positive", (~F.col("positive")).alias("unlabelled"), _feature_lists()("text").alias("features")))
    n_positive, n_unlabelled = sample.agg(F.count_if("positive"), F.count_if("unlabelled")).first()
    if not n_positive or not n_unlabelled:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    expected = (F.col("u") + 1) * (n_positive / n_unlabelled)
    chosen = (sample.select("positive", "unlabelled", F.explode("features").alias("feature"))
              .groupBy("feature").agg(F.count_if("positive").alias("p"), F.count_if("unlabelled").alias("u"))
              .select("feature", ((F.col("p") - expected) / F.sqrt(expected + 1)).alias("excess"))
              .where("excess > 4").agg(F.array_sort(F.collect_set("feature")).alias("known")))
    features = np.array(chosen.first()["known"], np.int64)
    rows = (sample.crossJoin(F.broadcast(chosen))
            .select("positive", "unlabelled", F.array_intersect("features", "known").alias("present")).collect())
    row = np.repeat(np.arange(len(rows)), [len(r["present"]) for r in rows])
    column = np.searchsorted(features, np.array([f for r in rows for f in r["present"]], np.int64))
    weights, bias = minimize_risk(row, column, len(features), np.array([r["positive"] for r in rows], float),
                                  np.array([r["unlabelled"] for r in rows], float), prior)
    return ToxicityModel(features, weights, bias)


def minimize_risk(row: np.ndarray, column: np.ndarray, n_features: int, positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                  steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model under the non-negative risk estimate.

    Text ``row[i]`` has feature ``column[i]``; no other features are present.
    """
    positive, unlabelled = positive / positive.sum(), unlabelled / unlabelled.sum()
    n = len(positive)
    w, mean, square = np.zeros((3, n_features + 1))
    for step in range(1, steps + 1):
        g = np.bincount(row, w[column], n) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(g, -30, 30)))
        clean_risk = (unlabelled - prior * positive) @ np.logaddexp(0, g)
        slope = (unlabelled - prior * positive) * p
        slope = slope + prior * positive * (p - 1) if clean_risk >= 0 else -slope
        gradient = np.append(np.bincount(column, slope[row], n_features), slope.sum()) + decay * w
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        w = w - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def scorer(model: ToxicityModel) -> Callable[..., Column]:
    """A function of a text column that gives the chance that the text is toxic, 0 to 1."""
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(lower=True, plain=True)
        weights = np.zeros(1 << FEATURE_BITS)
        weights[model.features] = model.weights
        for column in columns:
            sums = []
            for part in slices_by_bytes(column):
                hits = [np.zeros(0, np.int64)]
                for feature, row in text_features(hasher, part):
                    hit = weights[feature] != 0
                    hits.append((row[hit] << FEATURE_BITS) | feature[hit])
                hits = np.unique(np.concatenate(hits))
                sums.append(np.bincount(hits >> FEATURE_BITS, weights[hits & ((1 << FEATURE_BITS) - 1)], len(part)))
            g = np.concatenate([np.zeros(0), *sums]).astype(float) + model.bias
            yield pa.array(1 / (1 + np.exp(-np.clip(g, -30, 30))))
    return F.arrow_udf(score, "double")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not judged toxic, learning from ``labels`` (doc_id, toxic)."""
    return docs.where(scorer(fit(*by_id(docs, labels)))("text") < 0.5)


def by_id(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents and labels with their ``doc_id`` as ``id``."""
    return docs.select(F.col("doc_id").alias("id"), "text"), labels.select(F.col("doc_id").alias("id"), "toxic")
