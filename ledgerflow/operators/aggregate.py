"""Counting and summing: totals, per-key sums, word counts and count maps.

All of these are hash aggregations that Spark splits into a partial
aggregation before the shuffle and a final one after it, so a hot key costs one
pre-aggregated row per task rather than all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.scalar import single_count_map


def sum_global(df: DataFrame, value: str = "num", out: str = "total") -> DataFrame:
    """One row: the 64-bit sum of the non-null ``value`` (0 when there is none)."""
    return df.agg(F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0).cast("bigint"))
                  .alias(out))


def sum_by_key(df: DataFrame, keys: Sequence[str], value: str = "num",
               out: str = "total", count_as: str | None = None) -> DataFrame:
    """Per key: 64-bit sum of ``value`` (0 if all null), and optionally the row count."""
    aggs = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    aggs.append(F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0).cast("bigint")).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def word_count(words: DataFrame, word: str = "word", out: str = "cnt",
               keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each word (per ``keys`` if given); null words form one group."""
    return words.groupBy(*keys, word).agg(F.count(F.lit(1)).alias(out))


def count_partial(rows: DataFrame, batch: str = "batch_id", shard: str = "shard",
                  out: str = "cnt") -> DataFrame:
    """Per batch and share: the share's partial row count."""
    return rows.groupBy(batch, shard).agg(F.count(F.lit(1)).alias(out))


def combine_partials(partials: DataFrame, batch: str = "batch_id", cnt: str = "cnt") -> DataFrame:
    """Adds the partial counts of every batch into one count per batch."""
    return partials.groupBy(batch).agg(F.sum(cnt).cast("bigint").alias(cnt))


def word_count_maps(words: DataFrame, keys: Sequence[str], word: str = "word",
                    out: str = "counts") -> DataFrame:
    """Per ``keys`` and word: a one-entry count map ``{word: occurrences}``.

    Grouping by the word comes before building the map, so every map holds
    exactly one entry; a batch's vocabulary is never gathered into one row.
    """
    return (words.groupBy(*keys, word).agg(F.count(F.lit(1)).alias("_lf_n"))
            .select(*keys, word, single_count_map(word, "_lf_n").alias(out)))


def merge_count_maps(maps: DataFrame, counts: str = "counts", keys: Sequence[str] = (),
                     word: str = "word", out: str = "cnt") -> DataFrame:
    """Adds count maps entry by entry into totals per ``keys`` and word.

    Exploding and summing never fails on a repeated key (``map_concat`` would).
    """
    return (maps.select(*keys, F.explode(counts).alias(word, "_lf_n"))
            .groupBy(*keys, word).agg(F.sum("_lf_n").cast("bigint").alias(out)))
