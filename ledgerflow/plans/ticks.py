"""Jobs over the counter deliveries: sums, running totals, validation and checks.

Every job first reduces deliveries to messages (one row per ``msg_id``), so a
replayed batch or an exact copy never counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.scalar import is_even, remainder_flag
from ledgerflow.operators.aggregate import sum_by_key
from ledgerflow.operators.running import running_total
from ledgerflow.operators.sequences import counter_restarts, overtaken_messages, seq_gaps
from ledgerflow.operators.validate import ack_outcomes, quarantine_ticks, with_channel_settings
from ledgerflow.plans import inputs
from ledgerflow.session import new_work_dir


def global_tick_sum(spark: SparkSession, base: str) -> DataFrame:
    """Total of all counter values over every source merged into one stream."""
    msgs = inputs.messages(spark, base)
    return msgs.agg(
        F.coalesce(F.sum("num"), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("n_msgs"),
        F.sum(F.col("num").isNull().cast("bigint")).alias("n_null"),
    ).select("total", F.col("n_msgs").cast("bigint"),
             F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"))


GLOBAL_TICK_SUM_SQL = """
WITH m AS (SELECT msg_id, max(num) AS num FROM tick_stream GROUP BY msg_id)
SELECT coalesce(sum(num), 0)::BIGINT AS total, count(*)::BIGINT AS n_msgs,
       count(*) FILTER (WHERE num IS NULL)::BIGINT AS n_null
FROM m
"""


def channel_sums(spark: SparkSession, base: str) -> DataFrame:
    """Messages and value sum per routing channel (exact string, nulls one group)."""
    msgs = inputs.messages(spark, base)
    return sum_by_key(msgs, ["channel"], "num", "total", count_as="n_msgs") \
        .select("channel", F.col("n_msgs").cast("bigint"), "total")


CHANNEL_SUMS_SQL = """
WITH m AS (SELECT msg_id, max(channel) AS channel, max(num) AS num
           FROM tick_stream GROUP BY msg_id)
SELECT channel, count(*)::BIGINT AS n_msgs, coalesce(sum(num), 0)::BIGINT AS total
FROM m GROUP BY channel
"""


def source_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Running total of each source's values in its own ``seq`` order."""
    msgs = inputs.messages(spark, base).select("source_id", "seq", "msg_id", "num")
    return running_total(msgs, "num", ["seq"], ["source_id"], materialize=True)


SOURCE_RUNNING_TOTAL_SQL = """
WITH m AS (SELECT msg_id, max(source_id) AS source_id, max(seq) AS seq, max(num) AS num
           FROM tick_stream GROUP BY msg_id)
SELECT source_id, seq, msg_id, num,
       coalesce(sum(num) OVER (PARTITION BY source_id ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS total
FROM m
"""


def emission_running_total(msgs: DataFrame, keys: tuple[str, ...] = (),
                           materialize: bool = True) -> DataFrame:
    """Running total over messages in emission order (``emitted_at``, ``msg_id``)."""
    return running_total(msgs, "num", ["emitted_at", "msg_id"], list(keys), materialize=materialize)


COUNTER_RUNNING_TOTAL_SQL = """
WITH m AS (SELECT msg_id, max(source_id) AS source_id, max(seq) AS seq, max(num) AS num,
                  max(emitted_at) AS emitted_at
           FROM tick_stream GROUP BY msg_id)
SELECT msg_id, source_id, seq, num,
       coalesce(sum(num) OVER (ORDER BY emitted_at, msg_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS total
FROM m
"""

CHANNEL_RUNNING_TOTAL_SQL = """
WITH m AS (SELECT msg_id, max(channel) AS channel, max(num) AS num, max(emitted_at) AS emitted_at
           FROM tick_stream GROUP BY msg_id)
SELECT channel, msg_id, num,
       coalesce(sum(num) OVER (PARTITION BY channel ORDER BY emitted_at, msg_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS total
FROM m
"""

ARRIVAL_RUNNING_TOTAL_SQL = """
WITH m AS (SELECT msg_id, min(delivered_at) AS first_delivered_at, max(num) AS num
           FROM tick_stream GROUP BY msg_id)
SELECT msg_id, first_delivered_at, num,
       coalesce(sum(num) OVER (ORDER BY first_delivered_at, msg_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS total
FROM m
"""


def tick_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Validates every delivery; writes clean and quarantined rows to their own
    tables and returns the quarantined rows with their reason."""
    clean, quarantined = quarantine_ticks(inputs.ticks(spark, base), inputs.channels(spark, base))
    out = new_work_dir(spark, "tick_quarantine")
    quarantined.write.mode("overwrite").partitionBy("reason").parquet(f"{out}/quarantine")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    back = spark.read.schema(quarantined.schema).parquet(f"{out}/quarantine")
    return back.select(*inputs.ticks(spark, base).columns, "reason")


TICK_QUARANTINE_SQL = """
WITH c AS (
  SELECT t.*, CASE WHEN t.num IS NULL THEN 'null_num'
                   WHEN t.channel IS NULL THEN 'null_channel'
                   WHEN t.channel NOT IN (SELECT channel FROM stream_channels) THEN 'unknown_channel'
                   WHEN t.attempt > 0 THEN 'redelivery' END AS reason
  FROM tick_stream t),
d AS (
  SELECT * EXCLUDE (reason),
         row_number() OVER (PARTITION BY msg_id, source_id, seq, num, channel, batch_id,
                                         attempt, emitted_at, delivered_at) AS rn
  FROM c WHERE reason IS NULL)
SELECT msg_id, source_id, seq, num, channel, batch_id, attempt, emitted_at, delivered_at, reason
FROM c WHERE reason IS NOT NULL
UNION ALL
SELECT msg_id, source_id, seq, num, channel, batch_id, attempt, emitted_at, delivered_at,
       'duplicate' FROM d WHERE rn > 1
"""


def tick_parity(spark: SparkSession, base: str) -> DataFrame:
    """Remainder of each message's value by 2, with the sign of the value."""
    msgs = inputs.messages(spark, base)
    return msgs.select("msg_id", "num", remainder_flag("num").cast("bigint").alias("flag"))


TICK_PARITY_SQL = """
WITH m AS (SELECT msg_id, max(num) AS num FROM tick_stream GROUP BY msg_id)
SELECT msg_id, num, (num % 2)::BIGINT AS flag FROM m
"""


def range_ack_validation(spark: SparkSession, base: str) -> DataFrame:
    """``ack`` for values in 10..20, ``fail`` otherwise; outcomes are written
    split by outcome and failed messages also go to a dead-letter table."""
    msgs = inputs.messages(spark, base).select("msg_id", "num")
    marked = ack_outcomes(msgs)
    out = new_work_dir(spark, "range_ack_validation")
    marked.write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/outcomes")
    written = spark.read.schema(marked.schema).parquet(f"{out}/outcomes")
    written.where(F.col("outcome") == "fail") \
        .select("msg_id", "num").write.mode("overwrite").parquet(f"{out}/dead_letter")
    return written.select("msg_id", "num", "outcome")


RANGE_ACK_VALIDATION_SQL = """
WITH m AS (SELECT msg_id, max(num) AS num FROM tick_stream GROUP BY msg_id)
SELECT msg_id, num, CASE WHEN num BETWEEN 10 AND 20 THEN 'ack' ELSE 'fail' END AS outcome FROM m
"""

EVEN_TICKS_APPEND_SQL = """
WITH m AS (SELECT msg_id, max(num) AS num FROM tick_stream GROUP BY msg_id)
SELECT msg_id, num FROM m WHERE num % 2 = 0
"""


def even_messages(msgs: DataFrame) -> DataFrame:
    """Messages whose value is even (null values dropped)."""
    return msgs.where(is_even("num")).select("msg_id", "num")


def tick_message_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per message with its first delivery time and delivery counts."""
    return inputs.messages(spark, base).select(
        "msg_id", "source_id", "seq", "num", "channel", "emitted_at",
        "first_delivered_at", "deliveries", "attempts")


TICK_MESSAGE_DEDUP_SQL = """
SELECT msg_id, max(source_id) AS source_id, max(seq) AS seq, max(num) AS num,
       max(channel) AS channel, max(emitted_at) AS emitted_at,
       min(delivered_at) AS first_delivered_at, count(*)::BIGINT AS deliveries,
       (max(attempt) + 1)::BIGINT AS attempts
FROM tick_stream GROUP BY msg_id
"""


def source_seq_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of sequence numbers each source emitted but never delivered."""
    return seq_gaps(inputs.ticks(spark, base))


SOURCE_SEQ_GAPS_SQL = """
WITH p AS (SELECT DISTINCT source_id, seq FROM tick_stream),
l AS (SELECT source_id, seq, lag(seq) OVER (PARTITION BY source_id ORDER BY seq) AS prev FROM p)
SELECT source_id, prev + 1 AS first_missing, seq - 1 AS last_missing,
       (seq - prev - 1)::BIGINT AS n_missing
FROM l WHERE seq - prev > 1
"""


def source_counter_restarts(spark: SparkSession, base: str) -> DataFrame:
    """Where a source's value dropped between consecutive valued messages."""
    return counter_restarts(inputs.messages(spark, base))


SOURCE_COUNTER_RESTARTS_SQL = """
WITH m AS (SELECT msg_id, max(source_id) AS source_id, max(seq) AS seq, max(num) AS num
           FROM tick_stream GROUP BY msg_id),
l AS (SELECT source_id, seq, num, lag(num) OVER (PARTITION BY source_id ORDER BY seq) AS prev_num
      FROM m WHERE num IS NOT NULL)
SELECT source_id, seq, prev_num, num FROM l WHERE num < prev_num
"""


def out_of_order_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages that arrived after a later message of the same source."""
    return overtaken_messages(inputs.messages(spark, base))


OUT_OF_ORDER_MESSAGES_SQL = """
WITH m AS (SELECT msg_id, max(source_id) AS source_id, max(seq) AS seq,
                  min(delivered_at) AS first_delivered_at
           FROM tick_stream GROUP BY msg_id),
s AS (SELECT *, min(first_delivered_at) OVER (PARTITION BY source_id ORDER BY seq
                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS overtaken_at FROM m)
SELECT source_id, seq, msg_id, first_delivered_at, overtaken_at
FROM s WHERE overtaken_at < first_delivered_at
"""


def source_batches(msgs: DataFrame) -> DataFrame:
    """Per source batch: distinct messages, value sum and attempts seen."""
    return msgs.groupBy("source_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n_msgs"),
        F.coalesce(F.sum("num"), F.lit(0)).cast("bigint").alias("total"),
        F.max("attempts").alias("attempts"))


SOURCE_BATCH_LEDGER_SQL = """
WITH m AS (SELECT msg_id, max(source_id) AS source_id, max(batch_id) AS batch_id,
                  max(num) AS num, max(attempt) AS attempt
           FROM tick_stream GROUP BY msg_id)
SELECT source_id, batch_id, count(*)::BIGINT AS n_msgs, coalesce(sum(num), 0)::BIGINT AS total,
       (max(attempt) + 1)::BIGINT AS attempts
FROM m GROUP BY source_id, batch_id
"""


def batch_running_totals(ledger: DataFrame) -> DataFrame:
    """Per source, messages and value delivered in batches up to each batch."""
    so_far = running_total(ledger, "n_msgs", ["batch_id"], ["source_id"], out="msgs_so_far",
                           materialize=True)
    so_far = running_total(so_far, "total", ["batch_id"], ["source_id"], out="total_so_far",
                           materialize=True)
    return so_far.select("source_id", "batch_id", "n_msgs", "msgs_so_far", "total_so_far")


SOURCE_BATCH_RUNNING_TOTAL_SQL = """
WITH m AS (SELECT msg_id, max(source_id) AS source_id, max(batch_id) AS batch_id,
                  max(num) AS num FROM tick_stream GROUP BY msg_id),
b AS (SELECT source_id, batch_id, count(*) AS n_msgs, coalesce(sum(num), 0) AS total
      FROM m GROUP BY 1, 2)
SELECT source_id, batch_id, n_msgs::BIGINT AS n_msgs,
       sum(n_msgs) OVER (PARTITION BY source_id ORDER BY batch_id)::BIGINT AS msgs_so_far,
       sum(total) OVER (PARTITION BY source_id ORDER BY batch_id)::BIGINT AS total_so_far
FROM b
"""


def tick_channel_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Each message with its channel's settings; unknown channels keep nulls."""
    msgs = inputs.messages(spark, base).select("msg_id", "channel")
    return with_channel_settings(msgs, inputs.channels(spark, base)) \
        .select("msg_id", "channel", "grouping", "n_tasks", "acking")


TICK_CHANNEL_ENRICH_SQL = """
WITH m AS (SELECT msg_id, max(channel) AS channel FROM tick_stream GROUP BY msg_id)
SELECT m.msg_id, m.channel, c.grouping, c.n_tasks, c.acking
FROM m LEFT JOIN stream_channels c ON m.channel = c.channel
"""

USER_COUNTER_SOURCE_SQL = """
SELECT max(source_id) AS source_id, max(batch_id) AS batch_id, msg_id, max(seq) AS seq,
       max(num) AS num
FROM tick_stream GROUP BY msg_id
"""
