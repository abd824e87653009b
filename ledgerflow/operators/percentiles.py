"""Exact percentiles per key, from distributed ranks instead of sorted groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.lookup import join_on_keys
from ledgerflow.operators.running import running_total
from ledgerflow.session import checkpoint_root


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, percents: dict[str, int], n: str) -> DataFrame:
    """Per key the number of rows ``n`` and, under each name of ``percents``, that percentile of ``value``.

    The p-th percentile is the smallest value that at least p percent of the
    key's values don't exceed; it always occurs. Rows are counted per value, and
    the running total of these counts over the values gives every rank, so a
    key that holds most rows is spread over tasks. Null keys form one group;
    rows without a value are left out.
    """
    checkpoint_root(df.sparkSession)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_lf_n")).checkpoint()
    sizes = counts.groupBy(*keys).agg(F.sum("_lf_n").alias(n))
    ranks = join_on_keys(running_total(counts, "_lf_n", [value], keys, out="_lf_upto"), sizes, keys, "inner")
    return ranks.groupBy(*keys, n).agg(*[
        F.min(F.when(F.col("_lf_upto") * 100 >= F.col(n) * percent, F.col(value))).alias(name) for name, percent in percents.items()])
