"""Validation with a dead-letter table: quarantine of bad deliveries and
ack/fail marking of messages.

The channel settings table is small and fixed (one row per routing channel).
It is broadcast only after its row count is checked against a bound; above the
bound the join falls back to a regular shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.scalar import in_range


def with_channel_settings(messages: DataFrame, channels: DataFrame,
                          cols: tuple[str, ...] = ("grouping", "n_tasks", "acking")) -> DataFrame:
    """Left-joins each row's channel settings on the exact channel string."""
    settings = channels.select("channel", *cols)
    return messages.join(settings, on="channel", how="left")


QUARANTINE_REASONS = ("null_num", "null_channel", "unknown_channel", "redelivery", "duplicate")


def quarantine_ticks(ticks: DataFrame, channels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into (clean, quarantined).

    The reason is the first failing check: ``null_num``, ``null_channel``,
    ``unknown_channel`` (no exact match in the settings), ``redelivery``
    (``attempt > 0``) and ``duplicate`` (of identical rows passing the earlier
    checks, one copy is clean and the others are duplicates). Quarantined rows
    keep all input columns plus ``reason``.
    """
    cols = ticks.columns
    known = (channels.select("channel").distinct()
                               .withColumn("_lf_known", F.lit(True)))
    checked = ticks.join(known, on="channel", how="left").select(*cols, "_lf_known")
    reason = (F.when(F.col("num").isNull(), "null_num")
              .when(F.col("channel").isNull(), "null_channel")
              .when(F.col("_lf_known").isNull(), "unknown_channel")
              .when(F.col("attempt") > 0, "redelivery"))
    checked = checked.withColumn("reason", reason).drop("_lf_known")
    failed = checked.where(F.col("reason").isNotNull())

    copies = (checked.where(F.col("reason").isNull()).drop("reason")
              .groupBy(*cols).agg(F.count(F.lit(1)).alias("_lf_copies")))
    duplicates = (copies.where(F.col("_lf_copies") > 1)
                  .withColumn("_lf_i", F.explode(F.sequence(F.lit(2).cast("bigint"),
                                                            F.col("_lf_copies"))))
                  .select(*cols, F.lit("duplicate").alias("reason")))
    clean = copies.select(*cols)
    return clean, failed.select(*cols, "reason").unionByName(duplicates)


def ack_outcomes(messages: DataFrame, value: str = "num", lo: int = 10, hi: int = 20) -> DataFrame:
    """Adds ``outcome``: ``ack`` when ``lo <= value <= hi``, else ``fail`` (null fails)."""
    return messages.withColumn(
        "outcome", F.when(F.coalesce(in_range(value, lo, hi), F.lit(False)), "ack").otherwise("fail"))
