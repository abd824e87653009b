"""Checks of what readers and replays did: entries passed over or taken twice, and messages that a replay changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.running import running_total
from ledgerflow.operators.spans import with_least_over, with_spans_over
from ledgerflow.plans import inputs
from ledgerflow.session import checkpoint_root
from ledgerflow.sources.tables import read_table


def log_commit_audit(spark: SparkSession, base: str) -> DataFrame:
    """Log entries that a transactional reader passed over (0 transactions) or took more than once.

    Entries after the last one taken of their partition are still waiting, and aren't listed.
    """
    commits = read_table(spark, base, "txn_commits").dropDuplicates(["txn_id", "log_part"])
    entries = inputs.txn_log(spark, base).select("log_part", "log_offset")
    checkpoint_root(spark)
    taken = with_spans_over(entries, commits, "log_part", "log_offset", "first_offset", "last_offset", "txn_id", "n_txns").checkpoint()
    last = taken.where("n_txns > 0").groupBy("log_part").agg(F.max("log_offset").alias("last_taken"))
    return (taken.where("n_txns <> 1").join(last, "log_part")
            .where("n_txns > 1 OR log_offset < last_taken").select("log_part", "log_offset", "n_txns"))


LOG_COMMIT_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT txn_id, log_part, first_offset, last_offset FROM txn_commits),
n AS (SELECT l.log_part, l.log_offset, count(DISTINCT c.txn_id)::BIGINT AS n_txns
      FROM txn_log l LEFT JOIN c ON l.log_part = c.log_part
       AND l.log_offset BETWEEN c.first_offset AND c.last_offset
      GROUP BY ALL)
SELECT log_part, log_offset, n_txns FROM n
WHERE n_txns > 1 OR (n_txns = 0 AND log_offset < (
    SELECT max(m.log_offset) FROM n m WHERE m.log_part = n.log_part AND m.n_txns > 0))
"""


def log_partition_lag(spark: SparkSession, base: str) -> DataFrame:
    """At each commit, how many entries of its log partition were appended but not yet covered by any commit.

    An entry starts to wait when it is appended and stops when the earliest
    commit that covers it is made, so a running total over time gives the lag.
    """
    commits = read_table(spark, base, "txn_commits").dropDuplicates(["txn_id", "log_part"])
    entries = with_least_over(inputs.txn_log(spark, base).select("log_part", "log_offset", "appended_at"), commits,
                              "log_part", "log_offset", "first_offset", "last_offset", "committed_at", "covered_at")
    changes = F.array(F.struct(F.col("appended_at").alias("at"), F.lit(1).alias("n")),
                      F.struct(F.greatest("appended_at", "covered_at").alias("at"), F.lit(-1).alias("n")))
    changes = (entries.withColumn("change", F.explode(F.when(F.col("covered_at").isNull(), F.slice(changes, 1, 1)).otherwise(changes)))
               .groupBy("log_part", "change.at").agg(F.sum("change.n").alias("n")))
    events = (changes.select("log_part", "at", "n", F.lit(None).cast("bigint").alias("txn_id"))
              .union(commits.select("log_part", "committed_at", F.lit(0), "txn_id")))
    # Nulls come first: a commit sees the changes of its own moment.
    waiting = running_total(events, "n", ["at", "txn_id"], ["log_part"], "lag", materialize=True)
    return waiting.where("txn_id is not null").select("txn_id", "log_part", F.col("at").alias("committed_at"), "lag")


LOG_PARTITION_LAG_SQL = """
WITH c AS (SELECT DISTINCT txn_id, log_part, first_offset, last_offset, committed_at FROM txn_commits),
e AS (SELECT l.log_part, l.log_offset, l.appended_at, min(c.committed_at) AS covered_at
      FROM txn_log l LEFT JOIN c ON l.log_part = c.log_part AND l.log_offset BETWEEN c.first_offset AND c.last_offset
      GROUP BY ALL)
SELECT c.txn_id, c.log_part, c.committed_at, count(e.log_offset)::BIGINT AS lag
FROM c LEFT JOIN e ON e.log_part = c.log_part AND e.appended_at <= c.committed_at
                  AND (e.covered_at IS NULL OR e.covered_at > c.committed_at)
GROUP BY ALL
"""


def source_batch_replay_diff(spark: SparkSession, base: str) -> DataFrame:
    """Messages that a replay of a source's batch added to its first attempt, or lost.

    Each message keeps the few attempts that held it, and each batch the few
    there were; comparing the two lists needs no pairs of messages.
    """
    batch = ["source_id", "batch_id"]
    held = read_table(spark, base, "rebuilt_batches").groupBy(*batch, "msg_id").agg(F.collect_set("attempt").alias("held"))
    attempts = (read_table(spark, base, "rebuilt_batches").groupBy(*batch).agg(F.array_sort(F.collect_set("attempt")).alias("all"))
                .where(F.size("all") > 1))
    first = F.array_contains("held", F.element_at("all", 1))
    replays = held.join(attempts, batch).withColumn("in_first", first).withColumn("attempt", F.explode(F.slice("all", 2, 2**31 - 1)))
    return (replays.where(F.array_contains("held", F.col("attempt")) != F.col("in_first"))
            .select(*batch, "attempt", "msg_id", F.when(F.col("in_first"), "lost").otherwise("added").alias("change")))


SOURCE_BATCH_REPLAY_DIFF_SQL = """
WITH d AS (SELECT DISTINCT source_id, batch_id, attempt, msg_id FROM rebuilt_batches),
a AS (SELECT source_id, batch_id, attempt, min(attempt) OVER (PARTITION BY source_id, batch_id) AS first
      FROM (SELECT DISTINCT source_id, batch_id, attempt FROM d)),
f AS (SELECT a.source_id, a.batch_id, a.attempt, d.msg_id
      FROM a JOIN d ON (a.source_id, a.batch_id, a.first) = (d.source_id, d.batch_id, d.attempt) WHERE a.attempt > a.first),
r AS (SELECT d.* FROM a JOIN d USING (source_id, batch_id, attempt) WHERE a.attempt > a.first)
SELECT source_id, batch_id, attempt, msg_id, 'lost' AS change FROM (SELECT * FROM f EXCEPT SELECT * FROM r)
UNION ALL
SELECT source_id, batch_id, attempt, msg_id, 'added' FROM (SELECT * FROM r EXCEPT SELECT source_id, batch_id, attempt, msg_id FROM f)
"""
