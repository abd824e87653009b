"""Reduce deliveries to messages.

A message is one ``msg_id`` (one sentence is one ``sentence_id``). It may be
delivered several times: a failed batch is delivered again with a higher
``attempt``, and some rows are exact copies. Fields the deliveries share are taken
with ``max``, which is deterministic and skips nulls, so a delivery whose
payload was unreadable (``num`` null) does not hide the value another delivery
of the same message carries. Where rows of one id are exact copies (a
sentence's deliveries, the reports of one delivery) all columns are grouping
keys instead, which keeps the aggregation hash-based; ``max`` over a string
would make it sort-based.

Each reduction is one hash aggregation on the id: partial aggregation runs
before the shuffle, and since an id has only a handful of deliveries there is
no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHARED_TICK_FIELDS = ("source_id", "seq", "num", "channel", "batch_id", "emitted_at")


def tick_messages(ticks: DataFrame) -> DataFrame:
    """One row per ``msg_id`` with its shared fields and delivery statistics.

    Columns: msg_id, source_id, seq, num, channel, batch_id, emitted_at,
    first_delivered_at, deliveries, attempts. Catalyst prunes the aggregates a
    caller does not use, so the scan reads only the columns needed.
    """
    return ticks.groupBy("msg_id").agg(
        *[F.max(c).alias(c) for c in _SHARED_TICK_FIELDS],
        F.min("delivered_at").alias("first_delivered_at"),
        F.count(F.lit(1)).alias("deliveries"),
        (F.max("attempt").cast("bigint") + F.lit(1)).alias("attempts"),
    )


def sentence_messages(feed: DataFrame) -> DataFrame:
    """One row per ``sentence_id``; deliveries of an id are identical copies.

    Columns: sentence_id, spout_id, seq, sentence, emitted_at, deliveries.
    """
    return feed.groupBy("sentence_id", "spout_id", "seq", "sentence", "emitted_at").agg(
        F.count(F.lit(1)).alias("deliveries"))


def distinct_deliveries(ticks: DataFrame) -> DataFrame:
    """One row per delivery ``(msg_id, attempt)`` with its channel; the rows of
    one delivery are exact copies."""
    return ticks.select("msg_id", "attempt", "channel").distinct()
