"""Resolving consumer reports into one outcome per delivery.

Every consumer task of an acking channel reports ``ack`` or ``fail`` for each
delivery. The delivery is ``fail`` if any report fails, ``ack`` once every one
of the channel's ``n_tasks`` tasks acked, and ``timeout`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.messages import distinct_deliveries


def acking_deliveries(ticks: DataFrame, channels: DataFrame) -> DataFrame:
    """Distinct ``(msg_id, attempt)`` of channels with acking on, with ``n_tasks``."""
    acking = channels.where(F.col("acking")).select("channel", "n_tasks")
    return distinct_deliveries(ticks).join(acking, on="channel", how="inner")


def report_summary(acks: DataFrame) -> DataFrame:
    """Per delivery: distinct reporting tasks and whether any report failed.

    Exact copies of a report collapse in the first aggregation, which also
    pre-aggregates before the shuffle.
    """
    per_task = (acks.groupBy("msg_id", "attempt", "task_id")
                .agg(F.max((F.col("outcome") == "fail").cast("int")).alias("_lf_fail")))
    return per_task.groupBy("msg_id", "attempt").agg(
        F.count(F.lit(1)).alias("n_reports"),
        (F.max("_lf_fail") > 0).alias("any_fail"))


def delivery_outcomes(ticks: DataFrame, acks: DataFrame, channels: DataFrame) -> DataFrame:
    """One row per acking delivery: msg_id, attempt, channel, n_reports, outcome."""
    deliveries = acking_deliveries(ticks, channels)
    joined = deliveries.join(report_summary(acks), on=["msg_id", "attempt"], how="left")
    n_reports = F.coalesce(F.col("n_reports"), F.lit(0)).cast("bigint")
    outcome = (F.when(F.coalesce(F.col("any_fail"), F.lit(False)), "fail")
               .when(n_reports == F.col("n_tasks").cast("bigint"), "ack")
               .otherwise("timeout"))
    return joined.select("msg_id", "attempt", "channel", n_reports.alias("n_reports"),
                         outcome.alias("outcome"))


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Per channel: deliveries and how many were acked, failed or timed out."""
    def n(value: str):
        return F.sum((F.col("outcome") == value).cast("bigint")).alias(f"n_{value}")
    return outcomes.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_deliveries"), n("ack"), n("fail"), n("timeout"))
