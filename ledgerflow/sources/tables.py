"""Declared schemas of the input tables and their batch and stream readers.

Reading with a declared schema (never inferring) keeps the plan stable and lets
the parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.streaming import fs

#: A file age that no file reaches: by default Spark skips files much older than the newest one read.
ANY_AGE = "365000d"

TICK_STREAM = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("num", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("emitted_at", T.TimestampType()),
    T.StructField("delivered_at", T.TimestampType()),
])

ACK_EVENTS = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("task_id", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
])

STREAM_CHANNELS = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("grouping", T.StringType()),
    T.StructField("n_tasks", T.IntegerType()),
    T.StructField("acking", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

TEXT_DROPS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("body", T.StringType()),
])

SENTENCE_FEED = T.StructType([
    T.StructField("sentence_id", T.LongType()),
    T.StructField("spout_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("sentence", T.StringType()),
    T.StructField("emitted_at", T.TimestampType()),
])

WORD_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("fn", T.StringType()),
    T.StructField("args", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

TXN_LOG = T.StructType([
    T.StructField("log_part", T.LongType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("appended_at", T.TimestampType()),
])

TXN_COMMITS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("log_part", T.LongType()),
    T.StructField("first_offset", T.LongType()),
    T.StructField("last_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

REBUILT_BATCHES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("num", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
])

TASK_RESTARTS = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("restarted_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "tick_stream": TICK_STREAM,
    "ack_events": ACK_EVENTS,
    "stream_channels": STREAM_CHANNELS,
    "text_drops": TEXT_DROPS,
    "sentence_feed": SENTENCE_FEED,
    "word_requests": WORD_REQUESTS,
    "txn_log": TXN_LOG,
    "txn_commits": TXN_COMMITS,
    "rebuilt_batches": REBUILT_BATCHES,
    "task_restarts": TASK_RESTARTS,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (a folder of ``<name>.parquet``)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table.

    A table stored as a folder is watched for new parquet parts; a table
    stored as one file is read by watching its folder for that name. The
    query's checkpoint records which parts were read, so each is read once,
    whatever its date. A micro-batch takes all parts that have arrived, unless
    ``max_files_per_trigger`` is given.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base, name)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))
