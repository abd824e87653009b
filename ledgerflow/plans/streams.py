"""Jobs that read their inputs as streams.

Each job starts its Structured Streaming query over the input table (a folder
of parquet parts that new parts land in), drains what has arrived with an
``availableNow`` trigger, and returns the table its sink holds. All state,
checkpoints and outputs live in a fresh folder under the shared checkpoint
root, so a rerun of a job never sees another run's state, while a restart of
the same query (same folders) resumes where it stopped.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.scalar import concat_prefix
from ledgerflow.functions.text import SPACE, explode_words
from ledgerflow.plans.log import running_batch_totals
from ledgerflow.plans.requests import asof_answers, daily_answers
from ledgerflow.plans.ticks import batch_running_totals
from ledgerflow.session import new_work_dir
from ledgerflow.sources.requests import HELLO_FN, WORDS_FN, requests_for
from ledgerflow.sources.tables import SCHEMAS, stream_table
from ledgerflow.sources.text_folder import stream_text_folder
from ledgerflow.streaming import jobs
from ledgerflow.streaming.sinks import KeyedLedger, SnapshotPublisher


def tick_message_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per message, kept as streaming state across micro-batches."""
    work = new_work_dir(spark, "tick_message_dedup")
    writer = jobs.message_dedup_stream(stream_table(spark, base, "tick_stream"), f"{work}/messages",
                                       f"{work}/checkpoint")
    jobs.run_available(writer)
    return KeyedLedger(f"{work}/messages", ["msg_id"]).current(spark, jobs.MESSAGE_DEDUP_SCHEMA)


def sentence_delivery_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per sentence id with its deliveries, kept as streaming state."""
    work = new_work_dir(spark, "sentence_delivery_dedup")
    writer = jobs.sentence_dedup_stream(stream_table(spark, base, "sentence_feed"),
                                        f"{work}/sentences", f"{work}/checkpoint")
    jobs.run_available(writer)
    return KeyedLedger(f"{work}/sentences", ["sentence_id"]).current(spark, jobs.SENTENCE_DEDUP_SCHEMA)


def word_request_intake(spark: SparkSession, base: str) -> DataFrame:
    """Calls to ``words`` appended to the service's intake table, each once."""
    work = new_work_dir(spark, "word_request_intake")
    taken = requests_for(stream_table(spark, base, "word_requests"), WORDS_FN) \
        .select("request_id", "args", "requested_at")
    writer = jobs.intake(taken, f"{work}/intake", f"{work}/checkpoint")
    jobs.run_available(writer)
    return spark.read.schema("request_id bigint, args string, requested_at timestamp") \
        .parquet(f"{work}/intake")


def hello_responses(spark: SparkSession, base: str) -> DataFrame:
    """Answers every ``hello`` call once, keyed by request id."""
    work = new_work_dir(spark, "hello_responses")
    answers = requests_for(stream_table(spark, base, "word_requests"), HELLO_FN) \
        .select("request_id", concat_prefix("args").alias("response"))
    writer = jobs.intake(answers, f"{work}/responses", f"{work}/checkpoint")
    jobs.run_available(writer)
    return spark.read.schema("request_id bigint, response string").parquet(f"{work}/responses")


def even_ticks_append(spark: SparkSession, base: str) -> DataFrame:
    """Messages with an even value, appended as they arrive, each once."""
    work = new_work_dir(spark, "even_ticks_append")
    writer = jobs.even_messages_stream(stream_table(spark, base, "tick_stream"), f"{work}/even",
                                       f"{work}/checkpoint")
    jobs.run_available(writer)
    return spark.read.schema("msg_id bigint, num bigint").parquet(f"{work}/even")


def files_read_once(spark: SparkSession, base: str) -> DataFrame:
    """The file writes a consume-once folder reader takes, tracked in a ledger."""
    work = new_work_dir(spark, "files_read_once")
    writer = jobs.consume_once_stream(stream_table(spark, base, "text_drops"), f"{work}/read",
                                      f"{work}/checkpoint")
    jobs.run_available(writer)
    return KeyedLedger(f"{work}/read", ["path"]).current(spark, jobs.READ_FILES_SCHEMA)


def folder_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word counts of the files read once from the folder, published as
    complete snapshots; returns the newest one."""
    work = new_work_dir(spark, "folder_word_count")
    writer = jobs.consume_once_stream(stream_table(spark, base, "text_drops"), f"{work}/read",
                                      f"{work}/checkpoint", counts_root=f"{work}/counts")
    jobs.run_available(writer)
    return SnapshotPublisher(f"{work}/counts").read_latest(spark, jobs.COUNTS_SCHEMA)


def snapshot_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Newest complete snapshot of the running sentence-feed word counts."""
    work = new_work_dir(spark, "snapshot_word_counts")
    writer = jobs.word_count_snapshots(stream_table(spark, base, "sentence_feed"), f"{work}/counts",
                                       f"{work}/checkpoint")
    jobs.run_available(writer)
    return SnapshotPublisher(f"{work}/counts").read_latest(spark, jobs.COUNTS_SCHEMA)


def queryable_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Ingests the sentence feed into published counts, then answers each
    ``words`` call against the newest complete snapshot."""
    work = new_work_dir(spark, "queryable_word_count")
    writer = jobs.word_count_snapshots(stream_table(spark, base, "sentence_feed"), f"{work}/counts",
                                       f"{work}/ingest_checkpoint")
    jobs.run_available(writer)
    reqs = requests_for(stream_table(spark, base, "word_requests"), WORDS_FN)
    writer = jobs.request_answers_stream(reqs, f"{work}/counts", f"{work}/answers",
                                         f"{work}/answer_checkpoint")
    jobs.run_available(writer)
    return KeyedLedger(f"{work}/answers", ["request_id"]) \
        .current(spark, jobs.ANSWERS_SCHEMA).select("request_id", "total")


def live_request_answers(spark: SparkSession, base: str) -> DataFrame:
    """Answers ``words`` calls while the sentence ingest is still running.

    Answering starts with the first complete snapshot of the counts. Every
    request micro-batch reads the newest snapshot complete at that moment and
    records its version beside the answer (-1 if there are no sentences at all).
    Columns: request_id, total, snapshot_version.
    """
    work = new_work_dir(spark, "live_request_answers")
    ingest = jobs.word_count_snapshots(
        stream_table(spark, base, "sentence_feed"), f"{work}/counts", f"{work}/ingest_checkpoint")
    reqs = requests_for(stream_table(spark, base, "word_requests"), WORDS_FN)
    answer = jobs.request_answers_stream(reqs, f"{work}/counts", f"{work}/answers",
                                         f"{work}/answer_checkpoint")
    errors: list[BaseException] = []

    def run_ingest() -> None:
        try:
            jobs.run_available(ingest)
        except BaseException as exc:  # reported after both finish
            errors.append(exc)

    ingesting = threading.Thread(target=run_ingest)
    ingesting.start()
    counts = SnapshotPublisher(f"{work}/counts")
    while ingesting.is_alive() and counts.latest(spark) is None:
        ingesting.join(0.5)
    jobs.run_available(answer)
    ingesting.join()
    if errors:
        raise errors[0]
    return KeyedLedger(f"{work}/answers", ["request_id"]).current(spark, jobs.ANSWERS_SCHEMA)


def take_sentences_and_calls(spark: SparkSession, base: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Takes the sentences and ``words`` calls that have arrived since the last call with ``work``, and gives all taken so far."""
    sents = stream_table(spark, base, "sentence_feed").dropDuplicates(["sentence_id"])
    jobs.run_available(jobs.intake(sents, f"{work}/sentences", f"{work}/sentence_checkpoint"))
    reqs = requests_for(stream_table(spark, base, "word_requests"), WORDS_FN)
    jobs.run_available(jobs.intake(reqs, f"{work}/requests", f"{work}/request_checkpoint"))
    sentences = spark.read.schema(SCHEMAS["sentence_feed"]).parquet(f"{work}/sentences").dropDuplicates(["sentence_id"])
    return sentences, spark.read.schema(SCHEMAS["word_requests"]).parquet(f"{work}/requests")


def requests_asof_counts(spark: SparkSession, base: str) -> DataFrame:
    """Ingests sentences and calls as two streams, then answers every ``words``
    call from the counts as they stood at its time."""
    sentences, calls = take_sentences_and_calls(spark, base, new_work_dir(spark, "requests_asof_counts"))
    words = explode_words(sentences.select("sentence_id", "emitted_at", "sentence"), "sentence",
                          SPACE, keep=["sentence_id", "emitted_at"])
    return asof_answers(words, calls)


def repeated_request_answers(spark: SparkSession, base: str) -> DataFrame:
    """Ingests sentences and calls as two streams, then answers every ``words``
    call again for the end of each day, so that callers see their totals grow."""
    return daily_answers(*take_sentences_and_calls(spark, base, new_work_dir(spark, "repeated_request_answers")))


def exactly_once_log_count(spark: SparkSession, base: str) -> DataFrame:
    """Commits each transactional batch of the log once; returns the committed
    ledger read back with the running total after each batch."""
    work = new_work_dir(spark, "exactly_once_log_count")
    writer = jobs.exactly_once_log_stream(stream_table(spark, base, "txn_log"), work,
                                          f"{work}/checkpoint")
    jobs.run_available(writer)
    ledger = KeyedLedger(f"{work}/ledger", ["batch_id"]).current(
        spark, f"batch_id bigint, cnt bigint, {jobs.MSG_BUCKET} bigint").select("batch_id", "cnt")
    return running_batch_totals(ledger)


def _running(spark: SparkSession, base: str, job: str, order, keys=()) -> DataFrame:
    work = new_work_dir(spark, job)
    writer = jobs.running_total_stream(stream_table(spark, base, "tick_stream"), work,
                                       f"{work}/checkpoint", order, keys)
    jobs.run_available(writer)
    return KeyedLedger(f"{work}/totals", ["msg_id"]).current(spark, jobs.TOTALS_SCHEMA)


def counter_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Running total over all sources in emission order, exact under replays."""
    out = _running(spark, base, "counter_running_total", ("emitted_at", "msg_id"))
    return out.select("msg_id", "source_id", "seq", "num", "total")


def channel_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Running total per channel in emission order, one state per channel."""
    out = _running(spark, base, "channel_running_total", ("emitted_at", "msg_id"), ("channel",))
    return out.select("channel", "msg_id", "num", "total")


def arrival_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Running total in first-arrival order, as a live dashboard shows it."""
    out = _running(spark, base, "arrival_running_total", ("first_delivered_at", "msg_id"))
    return out.select("msg_id", "first_delivered_at", "num", "total")


def _source_batches(spark: SparkSession, base: str, job: str) -> DataFrame:
    work = new_work_dir(spark, job)
    writer = jobs.source_batch_ledger_stream(stream_table(spark, base, "tick_stream"), work,
                                             f"{work}/checkpoint")
    jobs.run_available(writer)
    return KeyedLedger(f"{work}/batches", ["source_id", "batch_id"]) \
        .current(spark, jobs.SOURCE_BATCH_SCHEMA)


def source_batch_ledger(spark: SparkSession, base: str) -> DataFrame:
    """One committed entry per source batch; a replayed batch replaces its entry."""
    return _source_batches(spark, base, "source_batch_ledger")


def source_batch_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Per source, messages and value delivered up to each committed batch."""
    return batch_running_totals(_source_batches(spark, base, "source_batch_running_total"))


def revised_source_totals(spark: SparkSession, base: str) -> DataFrame:
    """Totals per source of batches that a replay may have put together anew; only the last attempt stands."""
    work = new_work_dir(spark, "revised_source_totals")
    jobs.run_available(jobs.revised_totals_stream(stream_table(spark, base, "rebuilt_batches"), work, f"{work}/checkpoint"))
    return KeyedLedger(f"{work}/sources", ["source_id"]).current(spark, jobs.REVISED_TOTALS_SCHEMA)


REVISED_SOURCE_TOTALS_SQL = """
WITH d AS (SELECT source_id, batch_id, attempt, msg_id, max(num) AS num FROM rebuilt_batches GROUP BY ALL),
b AS (SELECT source_id, batch_id, max(attempt) AS last, count(DISTINCT attempt) > 1 AS replayed FROM d GROUP BY ALL),
m AS (SELECT source_id, count(*) AS n_msgs, coalesce(sum(num), 0) AS total
      FROM d JOIN b USING (source_id, batch_id) WHERE attempt = last GROUP BY ALL)
SELECT source_id, count(*)::BIGINT AS n_batches, count(*) FILTER (replayed)::BIGINT AS n_replayed,
       any_value(n_msgs)::BIGINT AS n_msgs, any_value(total)::BIGINT AS total
FROM b JOIN m USING (source_id) GROUP BY source_id
"""


def watched_folder_counts(spark: SparkSession, folder: str, counts_root: str, checkpoint: str) -> DataFrame:
    """Takes the ``.txt`` files that have landed in ``folder`` since the last call, and gives the counts of all words so far."""
    files = stream_text_folder(spark, folder)
    jobs.run_available(jobs.folder_word_count_stream(files, counts_root, checkpoint))
    return SnapshotPublisher(counts_root).read_latest(spark, jobs.COUNTS_SCHEMA)
