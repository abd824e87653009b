"""Jobs over the partitioned append-only log: transactional batches and counts.

Transactional batch ``b`` holds the rows ranked ``3b .. 3b+2`` (by offset) of
every log partition. One partition is far larger than the others, so ranks come
from the skew-safe running count rather than a window per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.aggregate import (combine_partials, count_partial, merge_count_maps,
                                            word_count, word_count_maps)
from ledgerflow.operators.running import running_total
from ledgerflow.plans import inputs
from ledgerflow.session import checkpoint_root
from ledgerflow.sources.batching import partition_batches

TAKE = 3
SHARES = 5

LOG_BATCHES_CTE = """
lb AS (SELECT log_part, log_offset, word,
              (row_number() OVER (PARTITION BY log_part ORDER BY log_offset) - 1) // 3 AS batch_id
       FROM txn_log)"""


def log_batches(spark: SparkSession, base: str) -> DataFrame:
    """Log rows with their transactional ``batch_id``."""
    return partition_batches(inputs.txn_log(spark, base), "log_part", "log_offset", TAKE)


def log_partition_batches(spark: SparkSession, base: str) -> DataFrame:
    """Each log row's transactional batch."""
    return log_batches(spark, base).select("log_part", "log_offset", "batch_id")


LOG_PARTITION_BATCHES_SQL = "WITH " + LOG_BATCHES_CTE + """
SELECT log_part, log_offset, batch_id::BIGINT AS batch_id FROM lb
"""


def with_share(rows: DataFrame, shares: int = SHARES) -> DataFrame:
    """Adds ``shard``: the counting share of a row, ``log_offset mod shares``."""
    return rows.withColumn("shard", F.pmod(F.col("log_offset"), F.lit(shares)).cast("bigint"))


def log_shard_partial_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per transactional batch, the partial counts of five counting shares."""
    return count_partial(with_share(log_batches(spark, base))).select("batch_id", "shard", "cnt")


LOG_SHARD_PARTIAL_COUNTS_SQL = "WITH " + LOG_BATCHES_CTE + """
SELECT batch_id::BIGINT AS batch_id, (log_offset % 5)::BIGINT AS shard, count(*)::BIGINT AS cnt
FROM lb GROUP BY 1, 2
"""


def batch_counts(batched: DataFrame) -> DataFrame:
    """Rows per transactional batch, combined from the shares' partial counts."""
    return combine_partials(count_partial(with_share(batched)))


def log_count_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Rows per transactional batch, combined from all counting shares."""
    return batch_counts(log_batches(spark, base)).select("batch_id", "cnt")


LOG_COUNT_PER_BATCH_SQL = "WITH " + LOG_BATCHES_CTE + """
SELECT batch_id::BIGINT AS batch_id, count(*)::BIGINT AS cnt FROM lb GROUP BY 1
"""


def log_word_counts_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Count of each word (exact text; nulls one group) within each batch."""
    return word_count(log_batches(spark, base), keys=["batch_id"]).select("batch_id", "word", "cnt")


LOG_WORD_COUNTS_PER_BATCH_SQL = "WITH " + LOG_BATCHES_CTE + """
SELECT batch_id::BIGINT AS batch_id, word, count(*)::BIGINT AS cnt FROM lb GROUP BY 1, 2
"""


def log_word_totals(spark: SparkSession, base: str) -> DataFrame:
    """Word totals over the whole log, by merging per-batch count maps.

    Map keys cannot be null, so the null word is carried beside the maps and
    added back as its own group. The batches are stored, so that the log is
    ranked only once for both.
    """
    checkpoint_root(spark)
    batched = log_batches(spark, base).select("batch_id", "word").checkpoint()
    maps = word_count_maps(batched.where(F.col("word").isNotNull()), ["batch_id"])
    merged = merge_count_maps(maps, "counts")
    nulls = batched.where(F.col("word").isNull()).agg(F.count(F.lit(1)).alias("cnt")) \
        .where(F.col("cnt") > 0).select(F.lit(None).cast("string").alias("word"), "cnt")
    return merged.unionByName(nulls)


LOG_WORD_TOTALS_SQL = """
SELECT word, count(*)::BIGINT AS cnt FROM txn_log GROUP BY word
"""


def running_batch_totals(counts: DataFrame) -> DataFrame:
    """batch_id, cnt, total: rows in batches 0 .. batch_id."""
    return running_total(counts, "cnt", ["batch_id"], out="total", materialize=True) \
        .select("batch_id", "cnt", "total")


EXACTLY_ONCE_LOG_COUNT_SQL = "WITH " + LOG_BATCHES_CTE + """,
bc AS (SELECT batch_id, count(*) AS cnt FROM lb GROUP BY batch_id)
SELECT batch_id::BIGINT AS batch_id, cnt::BIGINT AS cnt,
       sum(cnt) OVER (ORDER BY batch_id)::BIGINT AS total
FROM bc
"""

USER_SHARE_COUNTER_SQL = LOG_COUNT_PER_BATCH_SQL
