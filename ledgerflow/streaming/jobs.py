"""Long-running Structured Streaming jobs.

Each job takes a streaming DataFrame and folders under the shared checkpoint
root, and returns a ``DataStreamWriter`` (or a started query) that the caller
triggers: continuously in production, or with ``availableNow`` to drain what
has arrived. Progress lives in the checkpoint; every sink is idempotent per
micro-batch, so a crash between write and commit never counts anything twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerflow.functions.scalar import is_even
from ledgerflow.functions.text import SPACE, explode_words
from ledgerflow.operators.aggregate import word_count
from ledgerflow.operators.lookup import join_on_keys, request_word_sum
from ledgerflow.operators.running import running_total
from ledgerflow.operators.user_functions import RunningCode, states_before, user_running, user_states
from ledgerflow.sources.text_folder import file_words, skip_reason
from ledgerflow.streaming.sinks import KeyedLedger, SnapshotPublisher, append_sink

COUNTS_SCHEMA = "word string, cnt bigint"
# The column that stored messages and ledger entries are sorted by (a time or batch bucket).
MSG_BUCKET = "_lf_tb"


def run_available(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Processes everything that has arrived, then stops; raises on failure.

    It takes as long as the backlog needs, unless ``timeout_s`` is given.
    """
    query = writer.trigger(availableNow=True).start()
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream did not drain within {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


# ---------------------------------------------------------------- intake


def intake(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Appends the rows of a (filtered, projected) stream to a parquet table."""
    return append_sink(stream, path, checkpoint)


def even_messages_stream(ticks: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Appends messages with an even value, each ``msg_id`` once.

    Deliveries without a readable value are dropped before deduplication, so a
    message whose first delivery lost its payload is still taken from a later
    one. Seen ids are kept in the state store, sharded by id.
    """
    even = ticks.where(is_even("num")).select("msg_id", "num").dropDuplicates(["msg_id"])
    return append_sink(even, path, checkpoint)


# ---------------------------------------------------------------- dedup state

def message_dedup_stream(ticks: DataFrame, ledger_root: str, checkpoint: str) -> DataStreamWriter:
    """One row per message with first delivery time and delivery counts.

    A streaming aggregation by ``msg_id`` keeps every message's running
    statistics in the state store; each micro-batch's updated rows go to a
    keyed ledger whose newest entry per id is the answer.
    """
    agg = ticks.groupBy("msg_id").agg(
        F.max("source_id").alias("source_id"), F.max("seq").alias("seq"),
        F.max("num").alias("num"), F.max("channel").alias("channel"),
        F.max("emitted_at").alias("emitted_at"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.count(F.lit(1)).alias("deliveries"),
        (F.max("attempt").cast("bigint") + F.lit(1)).alias("attempts"))
    ledger = KeyedLedger(ledger_root, ["msg_id"])
    return (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, mb: ledger.write(df, mb)))


MESSAGE_DEDUP_SCHEMA = ("msg_id bigint, source_id bigint, seq bigint, num bigint, channel string, "
                        "emitted_at timestamp, first_delivered_at timestamp, deliveries bigint, "
                        "attempts bigint")


def sentence_dedup_stream(feed: DataFrame, ledger_root: str, checkpoint: str) -> DataStreamWriter:
    """One row per sentence id with its delivery count (state kept per id)."""
    agg = feed.groupBy("sentence_id", "spout_id", "seq", "sentence", "emitted_at").agg(
        F.count(F.lit(1)).alias("deliveries"))
    ledger = KeyedLedger(ledger_root, ["sentence_id"])
    return (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, mb: ledger.write(df, mb)))


SENTENCE_DEDUP_SCHEMA = ("sentence_id bigint, spout_id bigint, seq bigint, sentence string, "
                         "emitted_at timestamp, deliveries bigint")


# ---------------------------------------------------------------- word counts


def word_count_snapshots(feed: DataFrame, snapshot_root: str, checkpoint: str,
                         keep: int = 3) -> DataStreamWriter:
    """Keeps word counts of a sentence stream as state and publishes a complete
    numbered snapshot after every micro-batch.

    Repeat deliveries of a sentence id are dropped by streaming deduplication
    (its copies are identical); the counts are a streaming aggregation in
    complete mode, so each micro-batch hands the whole table to the publisher.
    """
    sentences = feed.select("sentence_id", "sentence").dropDuplicates(["sentence_id"])
    counts = word_count(explode_words(sentences, "sentence", SPACE, keep=["sentence_id"]))
    publisher = SnapshotPublisher(snapshot_root, keep)
    return (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, mb: publisher.publish(df, mb)))


def request_answers_stream(requests: DataFrame, snapshot_root: str, out_root: str,
                           checkpoint: str) -> DataStreamWriter:
    """Answers each micro-batch of ``words`` requests against the newest
    complete count snapshot at that moment (empty before the first one).

    The snapshot is read again in every micro-batch, so later requests see
    newer counts. Answers go to ``out_root/mb=N``, overwritten on replay.
    Columns: request_id, total, snapshot_version (-1 before any snapshot).
    """
    publisher = SnapshotPublisher(snapshot_root)
    ledger = KeyedLedger(out_root, ["request_id"])

    def answer(batch: DataFrame, mb: int) -> None:
        spark = batch.sparkSession
        version = publisher.latest(spark)
        counts = publisher.read_latest(spark, COUNTS_SCHEMA)
        answers = request_word_sum(batch, counts) \
            .withColumn("snapshot_version", F.lit(-1 if version is None else version).cast("bigint"))
        ledger.write(answers, mb)

    return (requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(answer))


ANSWERS_SCHEMA = "request_id bigint, total bigint, snapshot_version bigint"


# ---------------------------------------------------------------- folder reading


def first_writes_in(batch: DataFrame) -> DataFrame:
    """Readable writes of one micro-batch, each path at its earliest write."""
    readable = batch.where(skip_reason("path").isNull())
    w = Window.partitionBy("path").orderBy("modified_at", "file_id")
    return readable.withColumn("_lf_nth", F.row_number().over(w)) \
        .where(F.col("_lf_nth") == 1).drop("_lf_nth")


READ_FILES_SCHEMA = "file_id bigint, path string, modified_at timestamp"


def consume_once_stream(drops: DataFrame, read_root: str, checkpoint: str,
                        counts_root: str | None = None) -> DataStreamWriter:
    """Consume-once folder reader over a stream of file writes.

    Per micro-batch: decoy names are skipped, each path's earliest write is
    taken, paths already read by an earlier micro-batch (the ledger under
    ``read_root``) are dropped, and the files read are entered in the ledger.
    With ``counts_root``, the tab-separated word counts of the files read are
    merged into the previous snapshot and published as a new complete version.
    """
    read_ledger = KeyedLedger(read_root, ["path"])
    publisher = SnapshotPublisher(counts_root) if counts_root else None

    def step(batch: DataFrame, mb: int) -> None:
        spark = batch.sparkSession
        seen = read_ledger.current(spark, READ_FILES_SCHEMA, before=mb).select("path")
        new = first_writes_in(batch).join(seen, "path", "left_anti")
        if publisher is None:
            read_ledger.write(new.select("file_id", "path", "modified_at"), mb)
            return
        # The bodies of the files read go to the ledger folder too, so the
        # counts below read them back instead of evaluating the batch again.
        read_ledger.write(new.select("file_id", "path", "modified_at", "body"), mb)
        new = read_ledger.read_mb(spark, READ_FILES_SCHEMA + ", body string", mb)
        delta = word_count(file_words(new))
        previous = publisher.read_latest(spark, COUNTS_SCHEMA, before=mb)
        merged = previous.unionByName(delta).groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))
        publisher.publish(merged, mb)

    return drops.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)


# ---------------------------------------------------------------- transactional log


def exactly_once_log_stream(log: DataFrame, root: str, checkpoint: str,
                            take: int = 3, shares: int = 5,
                            batches_per_bucket: int = 1024) -> DataStreamWriter:
    """Counts a partitioned log in transactional batches and commits each once.

    Rows of each partition arrive in offset order. Per micro-batch, a row's
    rank in its partition is the rows of that partition committed before
    (``progress`` ledger) plus its rank in this micro-batch; ``rank div take``
    is its transactional batch. Partial counts of ``shares`` counting shares
    are combined per batch and added to the batch's committed entry in the
    ``ledger``. Both ledgers are upsert tables keyed by micro-batch folders, so
    replaying a micro-batch rewrites exactly the entries it wrote before.
    Ledger entries are stored by bucket of ``batch_id``, and a micro-batch
    reads back only the buckets its batches fall in.
    """
    progress = KeyedLedger(f"{root}/progress", ["log_part"])
    ledger = KeyedLedger(f"{root}/ledger", ["batch_id"])

    def step(batch: DataFrame, mb: int) -> None:
        spark = batch.sparkSession
        before = progress.current(spark, "log_part bigint, n_rows bigint", before=mb)
        ranked = running_total(batch.select("log_part", "log_offset"), F.lit(1),
                               ["log_offset"], ["log_part"], out="_lf_pos")
        ranked = ranked.join(before, "log_part", "left").withColumn(
            "batch_id", F.floor((F.coalesce("n_rows", F.lit(0)) + F.col("_lf_pos") - 1)
                                / F.lit(take)).cast("bigint"))
        partials = ranked.groupBy("batch_id", F.pmod("log_offset", F.lit(shares)).alias("shard")) \
            .agg(F.count(F.lit(1)).alias("cnt"))
        delta = partials.groupBy("batch_id").agg(F.sum("cnt").cast("bigint").alias("cnt")) \
            .withColumn(MSG_BUCKET, F.floor(F.col("batch_id") / F.lit(batches_per_bucket))
                        .cast("bigint")).checkpoint(eager=True)
        span = delta.agg(F.min(MSG_BUCKET), F.max(MSG_BUCKET)).collect()[0]
        if span[0] is None:
            ledger.write(delta, mb, sort_by=[MSG_BUCKET])
        else:
            committed = ledger.current(spark, f"batch_id bigint, cnt bigint, {MSG_BUCKET} bigint",
                                       before=mb,
                                       where=F.col(MSG_BUCKET).between(F.lit(span[0]), F.lit(span[1])))
            entries = delta.join(committed.select("batch_id", F.col("cnt").alias("_lf_old")),
                                 "batch_id", "left") \
                .select("batch_id", (F.col("cnt") + F.coalesce("_lf_old", F.lit(0))).cast("bigint")
                        .alias("cnt"), MSG_BUCKET)
            ledger.write(entries, mb, sort_by=[MSG_BUCKET])
        moved = batch.groupBy("log_part").agg(F.count(F.lit(1)).alias("_lf_n")) \
            .join(before, "log_part", "left") \
            .select("log_part", (F.col("_lf_n") + F.coalesce("n_rows", F.lit(0))).cast("bigint")
                    .alias("n_rows"))
        progress.write(moved, mb)

    return log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)


# ---------------------------------------------------------------- running totals


def _message_state(ticks: DataFrame, *more: Column) -> DataFrame:
    """Streaming aggregation keeping one merged record per ``msg_id`` in the
    state store; in update mode each micro-batch emits the records of the
    messages it touched (new ones, replays, copies). ``more`` adds aggregates."""
    return ticks.groupBy("msg_id").agg(
        F.max("source_id").alias("source_id"), F.max("seq").alias("seq"),
        F.max("num").alias("num"), F.max("channel").alias("channel"),
        F.max("batch_id").alias("batch_id"), F.max("emitted_at").alias("emitted_at"),
        F.min("delivered_at").alias("first_delivered_at"),
        (F.max("attempt").cast("bigint") + F.lit(1)).alias("attempts"), *more)


MSG_STORE_SCHEMA = ("msg_id bigint, source_id bigint, seq bigint, num bigint, channel string, "
                    "batch_id bigint, emitted_at timestamp, first_delivered_at timestamp, "
                    f"attempts bigint, {MSG_BUCKET} bigint")


def _time_bucket(column: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(column)) / F.lit(seconds * 1_000_000)).cast("bigint")


def _bucketed_messages(ticks: DataFrame, order: str, seconds: int) -> DataFrame:
    """Merged messages with the time buckets (``_lf_buckets``) of all their deliveries."""
    delivered = _time_bucket("delivered_at" if order == "first_delivered_at" else order, seconds)
    return _message_state(ticks, F.collect_set(delivered).alias("_lf_buckets"))


def _messages_to_redo(changed: DataFrame, mb: int, msg_store: KeyedLedger, keys: Sequence[str], order: str,
                      seconds: int) -> tuple[DataFrame, DataFrame] | None:
    """Stores the messages that a micro-batch changed, and gives what has to be summed again.

    That is, for every key with a changed message, all its stored messages from
    the earliest changed bucket on; and each key with that bucket (``_lf_tb0``).
    A message that has left a bucket is marked there as ``gone``. None if
    nothing changed.
    """
    spark = changed.sparkSession
    schema = f"{MSG_STORE_SCHEMA}, gone boolean"
    here = _time_bucket(order, seconds)
    changed = (changed.withColumn(MSG_BUCKET, F.explode(F.array_union(F.array(here), F.col("_lf_buckets"))))
               .withColumn("gone", ~F.col(MSG_BUCKET).eqNullSafe(here)).drop("_lf_buckets"))
    msg_store.write(changed, mb, sort_by=[MSG_BUCKET])
    start = msg_store.read_mb(spark, schema, mb).groupBy(*keys).agg(F.min(MSG_BUCKET).alias("_lf_tb0"))
    first = start.agg(F.min("_lf_tb0")).collect()[0][0]
    if first is None:
        return None
    recent = msg_store.current(spark, schema, where=F.col(MSG_BUCKET) >= F.lit(first))
    scoped = join_on_keys(recent, start, keys, "inner") if keys else recent.crossJoin(start)
    return scoped.where(F.col(MSG_BUCKET) >= F.col("_lf_tb0")).drop("_lf_tb0"), start


def running_total_stream(ticks: DataFrame, root: str, checkpoint: str,
                         order: Sequence[str] = ("emitted_at", "msg_id"),
                         keys: Sequence[str] = (), bucket_seconds: int = 3600) -> DataStreamWriter:
    """Running total of message values per ``keys`` in ``order``, kept exact
    under replays, copies, late arrivals and restarts.

    The state store merges all deliveries of a message, so each micro-batch
    sees only the messages it changed. Messages are stored by time bucket of
    the first order column (``bucket_seconds``), next to one total per key and
    bucket. For every key a micro-batch touches, the buckets from its earliest
    changed message on are re-read (row groups of earlier ones are skipped), their
    running totals recomputed on top of the carry (the sum of the earlier
    buckets' totals) and written to the totals ledger, whose newest entry per
    ``msg_id`` is the answer. The work per micro-batch is bounded by how late
    messages arrive, not by the length of the history.

    A later delivery can move a message to another bucket, such as one with an
    earlier delivery time. The state keeps the buckets of all deliveries, and a
    message is marked as gone in those that it is not counted in.
    """
    msg_store = KeyedLedger(f"{root}/messages", ["msg_id", MSG_BUCKET])
    bucket_totals = KeyedLedger(f"{root}/buckets", [*keys, MSG_BUCKET])
    totals = KeyedLedger(f"{root}/totals", ["msg_id"])
    order = list(order)
    keys = list(keys)
    bucket_schema = ", ".join([f"{k} string" if k == "channel" else f"{k} bigint" for k in keys]
                              + [f"{MSG_BUCKET} bigint", "total bigint"])

    def step(changed: DataFrame, mb: int) -> None:
        spark = changed.sparkSession
        found = _messages_to_redo(changed, mb, msg_store, keys, order[0], bucket_seconds)
        if found is None:
            return
        suffix, start = found
        earlier = bucket_totals.current(spark, bucket_schema)
        earlier = join_on_keys(earlier, start, keys, "inner") if keys else earlier.crossJoin(start)
        carry = earlier.where(F.col(MSG_BUCKET) < F.col("_lf_tb0")).groupBy(*keys) \
            .agg(F.sum("total").alias("_lf_carry"))
        summed = running_total(suffix.where(~F.col("gone")), "num", order, keys, out="_lf_in",
                               materialize=True)
        # Without keys the carry is one row (a global aggregate always is).
        withc = join_on_keys(summed, carry, keys, "left") if keys else summed.crossJoin(carry)
        out = withc.withColumn("total", (F.coalesce("_lf_carry", F.lit(0)) + F.col("_lf_in")).cast("bigint"))
        totals.write(out.select("msg_id", "source_id", "seq", "channel", "num",
                                "emitted_at", "first_delivered_at", "total"), mb)
        bucket_totals.write(suffix.groupBy(*keys, MSG_BUCKET).agg(
            F.coalesce(F.sum(F.when(~F.col("gone"), F.col("num"))), F.lit(0)).cast("bigint").alias("total")), mb)

    return (_bucketed_messages(ticks, order[0], bucket_seconds).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(step))


TOTALS_SCHEMA = ("msg_id bigint, source_id bigint, seq bigint, channel string, num bigint, "
                 "emitted_at timestamp, first_delivered_at timestamp, total bigint")


def user_running_stream(ticks: DataFrame, code: RunningCode, root: str, checkpoint: str,
                        keys: Sequence[str] = ("channel",), order: Sequence[str] = ("emitted_at", "msg_id"),
                        bucket_seconds: int = 3600) -> DataStreamWriter:
    """Runs user code with a state over the messages of each key in ``order``, however late they arrive.

    ``code`` sees a key's messages of one time bucket at a time, in sorted
    chunks; its state after each bucket alone is stored. When messages change,
    the states of their buckets are made anew, the state before a bucket is
    merged from those of all earlier ones, and the code runs again from there
    over the key's later messages. So an old message that arrives late takes its
    place as if it had been there from the start. The buckets of a busy key are
    spread over tasks; ``bucket_seconds`` sets how many there are.

    The newest entry per ``msg_id`` below ``root/totals`` is the answer.
    """
    keys, order = list(keys), list(order)
    msg_store = KeyedLedger(f"{root}/messages", ["msg_id", MSG_BUCKET])
    states = KeyedLedger(f"{root}/states", [*keys, MSG_BUCKET])
    values = KeyedLedger(f"{root}/totals", ["msg_id"])
    place = [*keys, MSG_BUCKET]

    def step(changed: DataFrame, mb: int) -> None:
        spark = changed.sparkSession
        found = _messages_to_redo(changed, mb, msg_store, keys, order[0], bucket_seconds)
        if found is None:
            return
        suffix, start = found
        touched = msg_store.read_mb(spark, MSG_STORE_SCHEMA, mb).select(*place).distinct()
        redone = user_states(join_on_keys(suffix, touched, place, "inner"), place, order, code, skip="gone")
        states.write(redone, mb)
        stored = states.current(spark, redone.schema.simpleString()[7:-1].replace(":", " "))
        before = states_before(join_on_keys(stored, start, keys, "inner").drop("_lf_tb0"), keys, MSG_BUCKET, code)
        live = join_on_keys(suffix.where(~F.col("gone")), before, place, "inner")
        out = user_running(live, place, order, code, out="total")
        values.write(out.select("msg_id", "source_id", "seq", "channel", "num", "emitted_at", "first_delivered_at", "total"), mb)

    return (_bucketed_messages(ticks, order[0], bucket_seconds).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(step))


def source_batch_ledger_stream(ticks: DataFrame, root: str, checkpoint: str,
                               batches_per_bucket: int = 64) -> DataStreamWriter:
    """One ledger entry per source batch (messages, value sum, attempts).

    The state store merges all deliveries of a message, so each micro-batch
    sees only the messages it changed. Messages are stored by bucket of
    ``batch_id`` (``batches_per_bucket`` consecutive batches); the source
    batches a micro-batch touches are recounted from their buckets only and
    their entries rewritten, so a batch delivered again replaces its entry
    instead of adding to it.
    """
    msg_store = KeyedLedger(f"{root}/messages", ["msg_id"])
    batches = KeyedLedger(f"{root}/batches", ["source_id", "batch_id"])

    def step(changed: DataFrame, mb: int) -> None:
        spark = changed.sparkSession
        changed = changed.withColumn(
            MSG_BUCKET, F.floor(F.col("batch_id") / F.lit(batches_per_bucket)).cast("bigint"))
        msg_store.write(changed, mb, sort_by=[MSG_BUCKET])
        changed = msg_store.read_mb(spark, MSG_STORE_SCHEMA, mb)
        first, last = changed.agg(F.min(MSG_BUCKET), F.max(MSG_BUCKET)).collect()[0]
        if first is None:
            return
        touched = changed.select("source_id", "batch_id").distinct()
        stored = msg_store.current(spark, MSG_STORE_SCHEMA,
                                   where=F.col(MSG_BUCKET).between(first, last))
        entries = stored.join(touched, ["source_id", "batch_id"], "left_semi") \
            .groupBy("source_id", "batch_id").agg(
                F.count(F.lit(1)).alias("n_msgs"),
                F.coalesce(F.sum("num"), F.lit(0)).cast("bigint").alias("total"),
                F.max("attempts").alias("attempts"))
        batches.write(entries, mb)

    return (_message_state(ticks).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(step))


SOURCE_BATCH_SCHEMA = "source_id bigint, batch_id bigint, n_msgs bigint, total bigint, attempts bigint"


def revised_totals_stream(deliveries: DataFrame, root: str, checkpoint: str,
                          batches_per_bucket: int = 64) -> DataStreamWriter:
    """Totals per source when a replayed batch may hold other messages than before.

    Only a batch's highest attempt stands, as a whole. The state store drops
    copies and keeps a count and a sum for each attempt; those that a
    micro-batch changed are entered below ``root/attempts``. For each of their
    batches, what stood before is taken from its source's totals and what
    stands now is added, so the totals hold for any order of arrival. Every
    step starts from the entries of earlier micro-batches alone, so a repeated
    one changes nothing.

    The newest entry per ``source_id`` below ``root/sources`` is the answer.
    """
    attempts = KeyedLedger(f"{root}/attempts", ["source_id", "batch_id", "attempt"])
    sources = KeyedLedger(f"{root}/sources", ["source_id"])
    each = ["source_id", "batch_id", "attempt", "msg_id"]
    counted = (deliveries.select(*each, "num").dropDuplicates(each).groupBy(*each[:3])
               .agg(F.count(F.lit(1)).alias("n_msgs"), F.coalesce(F.sum("num"), F.lit(0)).alias("total")))

    def standing(entries: DataFrame, sign: int) -> DataFrame:
        """The highest attempt of each batch as what it adds to its source (or takes away, if ``sign`` is -1)."""
        batches = entries.groupBy("source_id", "batch_id").agg(
            F.max_by(F.struct("n_msgs", "total"), "attempt").alias("last"), (F.count(F.lit(1)) > 1).cast("bigint").alias("n_replayed"))
        return batches.select("source_id", *[(F.lit(sign) * c).alias(n) for n, c in {
            "n_batches": F.lit(1), "n_replayed": F.col("n_replayed"), "n_msgs": F.col("last.n_msgs"), "total": F.col("last.total")}.items()])

    def step(changed: DataFrame, mb: int) -> None:
        spark = changed.sparkSession
        attempts.write(changed.withColumn(MSG_BUCKET, F.floor(F.col("batch_id") / batches_per_bucket).cast("bigint")), mb, sort_by=[MSG_BUCKET])
        changed = attempts.read_mb(spark, ATTEMPTS_SCHEMA, mb)
        first, last = changed.agg(F.min(MSG_BUCKET), F.max(MSG_BUCKET)).collect()[0]
        if first is None:
            return
        touched = changed.select("source_id", "batch_id").distinct()
        stood, stands = (attempts.current(spark, ATTEMPTS_SCHEMA, before=until, where=F.col(MSG_BUCKET).between(first, last))
                         .join(touched, ["source_id", "batch_id"], "left_semi") for until in (mb, mb + 1))
        totals = sources.current(spark, REVISED_TOTALS_SCHEMA, before=mb).join(touched.select("source_id").distinct(), "source_id", "left_semi")
        parts = totals.unionByName(standing(stood, -1)).unionByName(standing(stands, 1))
        sources.write(parts.groupBy("source_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in parts.columns[1:]]), mb)

    return counted.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(step)


ATTEMPTS_SCHEMA = f"source_id bigint, batch_id bigint, attempt int, n_msgs bigint, total bigint, {MSG_BUCKET} bigint"
REVISED_TOTALS_SCHEMA = "source_id bigint, n_batches bigint, n_replayed bigint, n_msgs bigint, total bigint"


def folder_word_count_stream(files: DataFrame, counts_root: str, checkpoint: str) -> DataStreamWriter:
    """Word counts of a real folder's files, published as a whole after every micro-batch.

    ``files`` (path, body) is a stream such as ``stream_text_folder`` gives,
    whose checkpoint remembers the files taken. The new files' counts are added
    to the newest published ones; a repeated micro-batch publishes the same
    version again.
    """
    publisher = SnapshotPublisher(counts_root)

    def step(batch: DataFrame, mb: int) -> None:
        previous = publisher.read_latest(batch.sparkSession, COUNTS_SCHEMA, before=mb)
        new = word_count(file_words(batch, keep=("path",)))
        publisher.publish(previous.unionByName(new).groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt")), mb)

    return files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
