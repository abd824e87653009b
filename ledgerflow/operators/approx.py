"""Approximate counting in bounded memory.

* Distinct counts use Spark's built-in DataSketches HLL aggregate
  (``hll_sketch_agg``): a fixed-size sketch per task and key, merged after the
  shuffle, so repeats of a value never raise the estimate. With
  ``lgConfigK = 16`` the relative standard error is about 0.4%. The sketches
  are mergeable, so per-period sketches can also be stored and rolled up.
* Frequent items use mergeable Misra-Gries summaries (Agarwal et al.,
  "Mergeable Summaries", PODS 2012). Every task keeps at most ``k`` counters
  while it scans its rows; when there are more, the ``(k+1)``-th largest count
  is subtracted from all of them and the amount is added to the task's
  decrement ``d``. For every word, ``f - d <= counter <= f`` holds per task, so
  summed over tasks ``sum(counters) + sum(d)`` lies in ``[f, f + N/(k+1)]``.
  The per-task summaries (``k`` rows each) are added up by a normal
  aggregation; no task or driver ever holds more than a summary.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root

# Log2 of the number of sketch buckets: 2^16 buckets give about 0.4% relative
# standard error, so a 2% bound holds at five standard deviations.
DISTINCT_LG_K = 16


def approx_distinct(df: DataFrame, col: str, out: str = "est", keys: tuple[str, ...] = (),
                    lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated number of distinct non-null ``col`` values (per ``keys``), as a double."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double").alias(out)
    return df.groupBy(*keys).agg(est) if keys else df.agg(est)


def _misra_gries(col: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        decrement = 0
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            counters = counters.add(pdf[col].value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = int(counters.nlargest(k + 1).iloc[-1])
                counters = counters[counters > cut] - cut
                decrement += cut
        words = pd.DataFrame({"word": counters.index.astype(object), "cnt": counters.values,
                              "dec": 0, "n": 0, "meta": False})
        meta = pd.DataFrame({"word": [None], "cnt": [0], "dec": [decrement], "n": [seen],
                             "meta": [True]})
        yield pd.concat([words, meta], ignore_index=True)
    return summarize


SUMMARY_SCHEMA = "word string, cnt bigint, dec bigint, n bigint, meta boolean"


def heavy_hitters(words: DataFrame, col: str = "word", support: float = 0.005,
                  k: int = 2000) -> DataFrame:
    """Words with estimated count at least ``support * N``: word, est_cnt.

    ``est_cnt`` is never below the true count and at most ``N / (k + 1)``
    above it. With ``k = 2000`` that is below ``0.0005 N``, so every word of
    true count ``>= support * N`` is reported and none under
    ``(support - 0.0005) * N``.
    """
    summaries = words.select(F.col(col).alias("word")).where(F.col("word").isNotNull()) \
        .mapInPandas(_misra_gries("word", k), SUMMARY_SCHEMA)
    # Counters and their error terms must come from one run: row order may differ in another.
    checkpoint_root(words.sparkSession)
    summaries = summaries.checkpoint()
    totals = summaries.where(F.col("meta")).agg(
        F.sum("dec").alias("_lf_dec"), F.sum("n").alias("_lf_n"))
    merged = summaries.where(~F.col("meta")).groupBy("word").agg(F.sum("cnt").alias("_lf_c"))
    est = merged.crossJoin(totals).select(
        "word", (F.col("_lf_c") + F.col("_lf_dec")).cast("bigint").alias("est_cnt"), "_lf_n")
    return est.where(F.col("est_cnt") >= F.lit(support) * F.col("_lf_n")).select("word", "est_cnt")
