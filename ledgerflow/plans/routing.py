"""Jobs that lay counter messages out for consumers and resolve their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.outcomes import delivery_outcomes, outcome_summary
from ledgerflow.operators.running import running_count, running_total
from ledgerflow.operators.sharding import fan_out_all, shard_balanced, shard_by_key
from ledgerflow.plans import inputs
from ledgerflow.sources.tables import read_table


def round_robin_shards(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Every message to exactly one of ``n`` consumers, in exactly even shares.

    Messages are numbered in ``msg_id`` order by the skew-safe running count
    and dealt out in turn, so shard sizes differ by at most one.
    """
    msgs = inputs.messages(spark, base).select("msg_id")
    numbered = running_count(msgs, ["msg_id"], out="_lf_i", materialize=True)
    return numbered.select("msg_id", F.pmod(F.col("_lf_i") - 1, F.lit(n)).cast("bigint").alias("shard"))


def channel_shards(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """Routes messages to ``n`` shards by channel and reports, per channel, its
    messages and the number of shards they landed in (always 1).

    The shard is a hash label, so the report is a partial-then-final
    aggregation: the hot channel is never gathered into one task here. A
    consumer that needs the rows physically together uses
    ``shard_by_key(..., partition=True)``.
    """
    msgs = inputs.messages(spark, base).select("msg_id", "channel")
    routed = shard_by_key(msgs, ["channel"], n)
    return routed.groupBy("channel").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.countDistinct("shard").cast("bigint").alias("n_shards"))


def channel_routing(spark: SparkSession, base: str) -> DataFrame:
    """Delivers each message to the consumers its channel's grouping names.

    ``all``: one row per consumer; ``global``: consumer 0; ``shuffle`` and
    ``none``: one consumer chosen by a hash of the message id; ``fields``: one
    consumer chosen by a hash of the value, so equal values meet.
    """
    msgs = inputs.messages(spark, base).select("msg_id", "channel", "num")
    settings = inputs.channels(spark, base).select("channel", "grouping", "n_tasks")
    routed = msgs.join(settings, on="channel", how="inner")
    n = F.col("n_tasks").cast("bigint")
    consumer = (F.when(F.col("grouping") == "global", F.lit(0).cast("bigint"))
                .when(F.col("grouping") == "fields", F.pmod(F.hash(F.col("num")), n))
                .otherwise(F.pmod(F.xxhash64(F.col("msg_id")), n)))
    fanned = fan_out_all(routed.where(F.col("grouping") == "all"), "n_tasks")
    single = routed.where(F.col("grouping") != "all").withColumn("consumer", consumer)
    cols = ["msg_id", "channel", "grouping", F.col("consumer").cast("bigint").alias("consumer")]
    return fanned.select(*cols).unionByName(single.select(*cols))


def task_local_sums(spark: SparkSession, base: str, n_tasks: int = 4) -> DataFrame:
    """Sums kept by each of ``n_tasks`` consumer tasks over the messages random
    routing sent it, reported after every message in emission order.

    Routing is a reproducible hash of the message id, so reruns and retries
    route alike. Columns: task, msg_id, num, task_total.
    """
    msgs = inputs.messages(spark, base).select("msg_id", "num", "emitted_at")
    routed = shard_balanced(msgs, n_tasks, out="task")
    summed = running_total(routed, "num", ["emitted_at", "msg_id"], ["task"], out="task_total",
                           materialize=True)
    return summed.select("task", "msg_id", "num", "task_total")


def message_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """One outcome per acking delivery from its consumers' reports."""
    out = delivery_outcomes(inputs.ticks(spark, base), read_table(spark, base, "ack_events"),
                            inputs.channels(spark, base))
    return out.select("msg_id", "attempt", "n_reports", "outcome")


MESSAGE_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT t.msg_id, t.attempt, c.n_tasks, c.channel
           FROM tick_stream t JOIN stream_channels c ON t.channel = c.channel WHERE c.acking),
r AS (SELECT msg_id, attempt, count(DISTINCT task_id) AS n_reports,
             bool_or(outcome = 'fail') AS any_fail
      FROM (SELECT DISTINCT * FROM ack_events) GROUP BY 1, 2)
SELECT d.msg_id, d.attempt, coalesce(r.n_reports, 0)::BIGINT AS n_reports,
       CASE WHEN coalesce(r.any_fail, false) THEN 'fail'
            WHEN coalesce(r.n_reports, 0) = d.n_tasks THEN 'ack' ELSE 'timeout' END AS outcome
FROM d LEFT JOIN r USING (msg_id, attempt)
"""


def channel_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per acking channel: deliveries acked, failed and timed out."""
    out = delivery_outcomes(inputs.ticks(spark, base), read_table(spark, base, "ack_events"),
                            inputs.channels(spark, base))
    return outcome_summary(out).select("channel", "n_deliveries", "n_ack", "n_fail", "n_timeout")


CHANNEL_OUTCOME_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT t.msg_id, t.attempt, c.n_tasks, c.channel
           FROM tick_stream t JOIN stream_channels c ON t.channel = c.channel WHERE c.acking),
r AS (SELECT msg_id, attempt, count(DISTINCT task_id) AS n_reports,
             bool_or(outcome = 'fail') AS any_fail
      FROM (SELECT DISTINCT * FROM ack_events) GROUP BY 1, 2),
o AS (SELECT d.channel, CASE WHEN coalesce(r.any_fail, false) THEN 'fail'
            WHEN coalesce(r.n_reports, 0) = d.n_tasks THEN 'ack' ELSE 'timeout' END AS outcome
      FROM d LEFT JOIN r USING (msg_id, attempt))
SELECT channel, count(*)::BIGINT AS n_deliveries,
       count(*) FILTER (WHERE outcome = 'ack')::BIGINT AS n_ack,
       count(*) FILTER (WHERE outcome = 'fail')::BIGINT AS n_fail,
       count(*) FILTER (WHERE outcome = 'timeout')::BIGINT AS n_timeout
FROM o GROUP BY channel
"""
