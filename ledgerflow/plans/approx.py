"""Approximate jobs: distinct words, frequent words and distinct messages per channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.approx import approx_distinct, heavy_hitters
from ledgerflow.plans import inputs
from ledgerflow.plans.files import merged_words

HEAVY_SUPPORT = 0.005


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct words over the sentence feed and the read files."""
    return approx_distinct(merged_words(spark, base), "word", out="est_words")


def approx_heavy_words(spark: SparkSession, base: str) -> DataFrame:
    """Words of the sentence feed occurring in at least 0.5% of all word
    occurrences, with counts at most 0.05% of all occurrences too high."""
    return heavy_hitters(inputs.sentence_words(spark, base), "word", HEAVY_SUPPORT)


def approx_channel_messages(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct messages per channel, from the raw deliveries.

    Replays and copies repeat a ``msg_id`` and so never raise the estimate;
    the sketches are built per task before the shuffle, so the hot channel
    costs one sketch per task.
    """
    ticks = inputs.ticks(spark, base).select("channel", "msg_id")
    return approx_distinct(ticks, "msg_id", out="est_msgs", keys=("channel",))

