"""Physical plans: no Python outside the user-function path, narrow scans, and
filters pushed into the parquet reader."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import files, log, requests, routing, sentences, ticks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDTF", "MapInArrow")

BUILT_IN = {
    "global_tick_sum": ticks.global_tick_sum,
    "channel_sums": ticks.channel_sums,
    "source_running_total": ticks.source_running_total,
    "source_seq_gaps": ticks.source_seq_gaps,
    "tick_quarantine": ticks.tick_quarantine,
    "message_outcomes": routing.message_outcomes,
    "channel_routing": routing.channel_routing,
    "sentence_word_count": sentences.sentence_word_count,
    "sentence_batch_word_counts": sentences.sentence_batch_word_counts,
    "request_word_lookup": requests.request_word_lookup,
    "file_word_occurrence_running": files.file_word_occurrence_running,
    "folder_word_count_per_poll": files.folder_word_count_per_poll,
    "log_word_totals": log.log_word_totals,
    "exactly_once_batches": log.log_count_per_batch,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(BUILT_IN))
def test_built_in_jobs_stay_in_the_jvm(spark, base, name):
    plan = _plan(BUILT_IN[name](spark, base))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_scans_read_only_needed_columns(spark, base):
    plan = _plan(ticks.channel_sums(spark, base))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.split(",")) <= {"msg_id:bigint", "num:bigint", "channel:string"}
                           for s in schemas)


def test_request_filter_reaches_the_scan(spark, base):
    plan = _plan(requests.word_request_intake(spark, base))
    assert "PushedFilters: [IsNotNull(fn), EqualTo(fn,words)]" in plan
    assert "client" not in re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)


def test_running_totals_have_no_unpartitioned_row_window(spark, base):
    plan = _plan(ticks.source_running_total(spark, base))
    windows = re.findall(r"Window \[[^\n]*", plan)
    # Every window over rows is partitioned by the bucket; only the bucket
    # table (one row per key and bucket) is windowed per key.
    assert windows and all("_lf_bucket" in w or "_lf_key" in w for w in windows)


def test_more_files_are_counted_in_more_tasks(spark, scratch):
    # Made-up files of a megabyte each.
    drops = spark.range(24).select(
        F.col("id").alias("file_id"), F.format_string("in/%d.txt", "id").alias("path"), F.timestamp_seconds("id").alias("modified_at"),
        F.lit(1_000_000).cast("long").alias("size_bytes"), F.repeat(F.lit("word\t"), 200_000).alias("body"))
    drops.write.parquet(f"{scratch}/text_drops.parquet")
    counts = files.file_word_counts(spark, scratch).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["file_id"], r["word"], r["cnt"]) for r in counts) == [(i, "word", 200_000) for i in range(24)]
    assert len({r["task"] for r in counts}) > 1
