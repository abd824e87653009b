"""Mixing sources to target weights with Sainte-Laguë apportionment.

The mix is a number of blocks of equally many tokens. They go to the sources
one by one, each to the source with the highest quotient of its target by
2k + 1, where k is the number of blocks it has; consecutive runs of this
sequence are the output shards, so each shard has an integer quota for every
source, close to the source's share. A source's documents stand in a seeded
random order; its blocks are cut from this order, which starts anew when the
source is used up. A document at the end of the last block may be taken in part.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import sum_before

#: Blocks in a mix, however large it is, and the shards they are dealt to.
BLOCKS = 1 << 20
SHARDS = 16
MOST_REPEATS = 3


def targets(sizes: np.ndarray, weights: np.ndarray, repeats: float = MOST_REPEATS) -> np.ndarray:
    """Shares of all sizes by weight, each at most ``repeats`` times its source's size;
    what is above goes to the other sources by weight, until none is above."""
    limits, total = sizes * repeats, sizes.sum()
    full = np.zeros(len(sizes), bool)
    while True:
        open_weight = weights[~full].sum()
        share = weights * ((total - limits[full].sum()) / open_weight if open_weight else 0)
        above = ~full & (share > limits)
        if not above.any():
            return np.where(full, limits, share)
        full |= above


def quotas(shares: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë seats per source: those with the ``seats`` highest quotients share / (2k + 1)."""
    if not seats or not shares.sum():
        return np.zeros(len(shares), np.int64)
    low = np.maximum(np.floor(shares / shares.sum() * seats).astype(np.int64) - len(shares), 0)
    # Sources take their next seats from a short list around the proportional number.
    each = np.arange(2 * len(shares) + 2)
    seat = low[:, None] + each
    quotient = shares[:, None] / (2 * seat + 1)
    order = np.lexsort((np.repeat(np.arange(len(shares)), len(each)), -quotient.ravel()))
    taken = order[: seats - low.sum()] // len(each)
    return low + np.bincount(taken, minlength=len(shares))


def with_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Adds size, the number of words of ``text`` (null: none), and the columns that order a
    source's documents at random: ``_order`` and, for ties, ``_text``."""
    text = F.xxhash64("text")
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
        "_order": F.xxhash64(F.lit(seed), "doc_id", text), "_text": text})


def mix_sources(rows: DataFrame, weights: dict[str | None, float]) -> DataFrame:
    """Adds source_size, target, taken (words in the mix, repeats counted) and ``in_shards``
    (taken by shard) to every one of ``rows`` (source, doc_id and the columns of ``with_sizes``).

    ``weights`` names every source, and null as None; a source without a weight
    is not taken. The mix has as many words as the documents. An empty or null
    text has no words and is never taken. Equal rows are taken as if they
    were different documents. Reruns give the same mix, whatever the
    partitioning. ``rows`` is read several times; store it first if it is derived.
    """
    spark = rows.sparkSession
    known = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "named string, weight double")
    found = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size"))
             .join(F.broadcast(known), F.col("source").eqNullSafe(F.col("named")), "left_semi").collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    sizes = np.array([found[s] for s in names], np.int64)
    wanted = targets(sizes.astype(float), np.array([weights[s] for s in names], float)) if names else sizes
    block = max(1, -(-int(sizes.sum()) // BLOCKS))
    blocks = round(int(sizes.sum()) / block)
    ends = np.array([quotas(wanted, blocks * (i + 1) // SHARDS) for i in range(SHARDS)]).reshape(SHARDS, len(names))
    ends = np.minimum(ends * block, MOST_REPEATS * sizes)
    plan = spark.createDataFrame(
        [(s, int(sizes[i]), float(wanted[i]), [int(e) for e in ends[:, i]]) for i, s in enumerate(names)],
        "_source string, source_size long, target double, _ends array<long>")
    placed = sum_before(rows, ["source"], ["_order", "doc_id", "_text"], F.col("size"), "_start")
    placed = placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")), "left")

    def until(end):
        """Words of the document among the first ``end`` words of its source's repeated order."""
        passes = [F.least(F.greatest(end - F.col("_start") - i * F.col("source_size"), F.lit(0)), F.col("size"))
                  for i in range(MOST_REPEATS)]
        return sum(passes[1:], passes[0])

    taken = F.transform("_ends", until)
    in_shards = F.transform("_taken", lambda t, i: t - F.when(i > 0, F.get("_taken", i - 1)).otherwise(0))
    return (placed.withColumn("_taken", taken)
            .withColumn("taken", F.coalesce(F.element_at("_taken", -1), F.lit(0)))
            .withColumn("in_shards", in_shards)
            .drop("_source", "_ends", "_start", "_taken", "_order", "_text"))


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Weights for the sources of ``docs`` by code point, null last, repeating ``cycle``."""
    names = [r[0] for r in docs.select("source").distinct().collect()]
    return {s: cycle[i % len(cycle)] for i, s in enumerate(sorted(names, key=lambda s: (s is None, s or "")))}


def mixed_documents(docs: DataFrame, weights: dict[str | None, float], seed: int = 0) -> DataFrame:
    """The whole documents of the mix, with the columns of ``docs``.

    A document comes once for each time that the mix takes it; if it is cut,
    half of its words or more count as all of them.
    """
    columns = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "source", "text")
    mix = mix_sources(with_sizes(columns, seed).drop("text"), weights)
    times = F.round(F.try_divide("taken", "size")).cast("int")
    return (mix.where(F.col("taken") > 0).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times)))
            .select("_row.*"))
