"""How long deliveries and the reports on them take, per channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.percentiles import exact_percentiles
from ledgerflow.operators.spans import spans_with_points
from ledgerflow.plans import inputs
from ledgerflow.session import checkpoint_root
from ledgerflow.sources.tables import read_table


def micros_between(start: str, end: str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def channel_delivery_latency(spark: SparkSession, base: str) -> DataFrame:
    """Delay percentiles of each channel's messages from emission to first delivery, in microseconds."""
    first = inputs.ticks(spark, base).groupBy("msg_id").agg(
        F.min(F.struct("delivered_at", "attempt", "channel", "emitted_at")).alias("first")).select("first.*")
    delays = first.select("channel", micros_between("emitted_at", "delivered_at").alias("delay"))
    return exact_percentiles(delays, ["channel"], "delay", {"p50_us": 50, "p95_us": 95, "p99_us": 99}, "n_msgs")


CHANNEL_DELIVERY_LATENCY_SQL = """
WITH f AS (SELECT *, epoch_us(delivered_at) - epoch_us(emitted_at) AS delay FROM tick_stream
           QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY delivered_at, attempt, channel NULLS FIRST) = 1),
r AS (SELECT channel, delay, row_number() OVER (PARTITION BY channel ORDER BY delay) AS i,
             count(*) OVER (PARTITION BY channel) AS n FROM f)
SELECT channel, any_value(n)::BIGINT AS n_msgs, min(delay) FILTER (i * 100 >= n * 50) AS p50_us,
       min(delay) FILTER (i * 100 >= n * 95) AS p95_us, min(delay) FILTER (i * 100 >= n * 99) AS p99_us
FROM r GROUP BY channel
"""


def ack_report_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per acking channel the time from delivery to the last report on it, in microseconds.

    ``n_straddling`` counts deliveries of which a reporting task restarted
    between the first and the last report, however often it did.
    """
    delivery = ["msg_id", "attempt"]
    acking = inputs.channels(spark, base).where("acking").select("channel")
    delivered = inputs.ticks(spark, base).join(acking, "channel").groupBy(*delivery, "channel").agg(F.min("delivered_at").alias("delivered_at"))
    events = read_table(spark, base, "ack_events")
    reports = events.groupBy(*delivery).agg(F.min("reported_at").alias("first_report"), F.max("reported_at").alias("last_report"))
    checkpoint_root(spark)
    reported = delivered.join(reports, delivery).checkpoint()
    spans = (reported.where("first_report < last_report").select(*delivery, "first_report", "last_report")
             .join(events.select(*delivery, "task_id").distinct(), delivery))
    straddling = spans_with_points(spans, read_table(spark, base, "task_restarts"), "task_id", delivery, "first_report", "last_report", "restarted_at")
    counts = reported.join(straddling, delivery, "left_semi").groupBy("channel").agg(F.count(F.lit(1)).alias("n_straddling"))
    latencies = reported.select("channel", micros_between("delivered_at", "last_report").alias("latency"))
    found = exact_percentiles(latencies, ["channel"], "latency", {"p50_us": 50, "p95_us": 95, "max_us": 100}, "n_deliveries")
    return found.join(counts, "channel", "left").select(
        "channel", "n_deliveries", F.coalesce("n_straddling", F.lit(0)).cast("bigint").alias("n_straddling"), "p50_us", "p95_us", "max_us")


ACK_REPORT_LATENCY_SQL = """
WITH d AS (SELECT msg_id, attempt, channel, min(delivered_at) AS delivered_at
           FROM tick_stream JOIN stream_channels USING (channel) WHERE acking GROUP BY ALL),
e AS (SELECT msg_id, attempt, min(reported_at) AS lo, max(reported_at) AS hi FROM ack_events GROUP BY ALL),
x AS (SELECT DISTINCT e.msg_id, e.attempt FROM e JOIN ack_events a USING (msg_id, attempt)
      JOIN task_restarts r ON r.task_id = a.task_id AND r.restarted_at > e.lo AND r.restarted_at <= e.hi),
l AS (SELECT d.channel, epoch_us(e.hi) - epoch_us(d.delivered_at) AS latency, x.msg_id IS NOT NULL AS straddles
      FROM d JOIN e USING (msg_id, attempt) LEFT JOIN x USING (msg_id, attempt)),
r AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY latency) AS i, count(*) OVER (PARTITION BY channel) AS n FROM l)
SELECT channel, any_value(n)::BIGINT AS n_deliveries, count(*) FILTER (straddles)::BIGINT AS n_straddling,
       min(latency) FILTER (i * 100 >= n * 50) AS p50_us, min(latency) FILTER (i * 100 >= n * 95) AS p95_us, max(latency) AS max_us
FROM r GROUP BY channel
"""
