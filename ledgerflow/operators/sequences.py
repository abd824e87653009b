"""Checks on per-source sequences: gaps, counter restarts and overtaken messages.

Each needs a neighbour in ``seq`` order within a source. Sources are few and
one may hold a large share of all messages, so a window per source would put
that source in one task; the skew-safe running aggregates of
:mod:`ledgerflow.operators.running` are used instead. Their inputs are
deduplicated messages, so they are materialized once before bucketing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.running import previous_value, running_agg


def seq_gaps(ticks: DataFrame) -> DataFrame:
    """Runs of sequence numbers between a source's lowest and highest delivered
    ``seq`` that no delivery carries: source_id, first_missing, last_missing,
    n_missing."""
    present = ticks.select("source_id", "seq").distinct()
    with_prev = previous_value(present, "seq", ["seq"], ["source_id"], out="_lf_prev",
                               materialize=True)
    gaps = with_prev.where(F.col("seq") - F.col("_lf_prev") > 1)
    return gaps.select(
        "source_id",
        (F.col("_lf_prev") + 1).alias("first_missing"),
        (F.col("seq") - 1).alias("last_missing"),
        (F.col("seq") - F.col("_lf_prev") - 1).alias("n_missing"))


def counter_restarts(messages: DataFrame) -> DataFrame:
    """Messages whose ``num`` is below the previous non-null ``num`` of the same
    source in ``seq`` order: source_id, seq, prev_num, num."""
    valued = messages.where(F.col("num").isNotNull()).select("source_id", "seq", "num")
    with_prev = previous_value(valued, "num", ["seq"], ["source_id"], out="prev_num",
                               materialize=True)
    return with_prev.where(F.col("num") < F.col("prev_num")) \
        .select("source_id", "seq", "prev_num", "num")


def overtaken_messages(messages: DataFrame) -> DataFrame:
    """Messages that first arrived after some later message of their source:
    source_id, seq, msg_id, first_delivered_at, overtaken_at (the earliest first
    arrival among the source's later messages)."""
    base = messages.select("source_id", "seq", "msg_id", "first_delivered_at")
    suffix = running_agg(base, "first_delivered_at", ["seq"], ["source_id"],
                         out="overtaken_at", kind="min", exclusive=True, descending=True,
                         materialize=True)
    return suffix.where(F.col("overtaken_at") < F.col("first_delivered_at")) \
        .select("source_id", "seq", "msg_id", "first_delivered_at", "overtaken_at")
