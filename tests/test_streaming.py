"""Streams: several micro-batches, restarts and replayed batches give the batch result.

Inputs are small tables built here and written as several parquet parts that
arrive one per trigger. A replay is forced by removing the last commit marker
from the test's own checkpoint, which makes Spark run that micro-batch again.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pandas as pd

from ledgerflow.functions.text import TAB, explode_lines, explode_words
from ledgerflow.operators.aggregate import word_count
from ledgerflow.sources.tables import SCHEMAS, stream_table
from ledgerflow.sources.text_folder import stream_text_folder
from ledgerflow.streaming import jobs
from ledgerflow.streaming.sinks import KeyedLedger, SnapshotPublisher

T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)


_CLOCK = [time.time()]


def _write_parts(spark, folder, name, parts):
    """Appends each part as its own parquet file, with rising modification
    times so that the stream takes them in this order."""
    path = os.path.join(folder, f"{name}.parquet")
    for rows in parts:
        before = set(os.listdir(path)) if os.path.isdir(path) else set()
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(path)
        _CLOCK[0] += 10
        for f in set(os.listdir(path)) - before:
            os.utime(os.path.join(path, f), (_CLOCK[0], _CLOCK[0]))
    return path


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _tick(msg, source, seq, num, channel, attempt, emit_s, deliver_s):
    return (msg, source, seq, num, channel, seq // 3, attempt,
            T0 + dt.timedelta(seconds=emit_s), T0 + dt.timedelta(seconds=deliver_s))


def _tick_parts():
    rows = [_tick(m, m % 2, m // 2, m * 10 - 50, ["a", "b", None][m % 3], 0, m, m + 1)
            for m in range(30)]
    first = rows[:12]
    # A copy, a replay whose first delivery lost its payload, and a late message.
    lost = list(rows[13])
    lost[3] = None
    second = rows[14:22] + [rows[3], tuple(lost)]
    replay = list(rows[13])
    replay[6] = 1
    third = rows[22:] + [rows[12], tuple(replay)]
    return [first, second, third]


def _expected_totals(parts, keys):
    pdf = pd.DataFrame([r for p in parts for r in p], columns=[f.name for f in SCHEMAS["tick_stream"]])
    msgs = pdf.groupby("msg_id").agg(num=("num", "max"), channel=("channel", "first"),
                                     emitted_at=("emitted_at", "max")).reset_index()
    msgs = msgs.sort_values(["emitted_at", "msg_id"])
    if keys:
        msgs["k"] = msgs["channel"].fillna("<null>")
        msgs["total"] = msgs.groupby("k")["num"].transform(lambda s: s.fillna(0).cumsum())
    else:
        msgs["total"] = msgs["num"].fillna(0).cumsum()
    return {int(r.msg_id): int(r.total) for r in msgs.itertuples()}


def test_running_total_stream_survives_restart_and_late_data(spark, scratch):
    parts = _tick_parts()
    # Five-second buckets spread the 30 messages over several stored buckets,
    # so carries between buckets are exercised; an hour puts them in one.
    for keys, width in (((), 5), (("channel",), 5), (("channel",), 3600)):
        base = os.path.join(scratch, f"in{len(keys)}_{width}")
        work = os.path.join(scratch, f"work{len(keys)}_{width}")
        _write_parts(spark, base, "tick_stream", parts[:1])

        def run():
            stream = stream_table(spark, base, "tick_stream", max_files_per_trigger=1)
            jobs.run_available(jobs.running_total_stream(stream, work, f"{work}/chk",
                                                         ("emitted_at", "msg_id"), keys,
                                                         bucket_seconds=width))
        run()
        _write_parts(spark, base, "tick_stream", parts[1:])
        run()
        got = KeyedLedger(f"{work}/totals", ["msg_id"]).current(spark, jobs.TOTALS_SCHEMA)
        assert {r.msg_id: r.total for r in got.collect()} == _expected_totals(parts, keys)


def test_exactly_once_log_count_after_replay(spark, scratch):
    words = {0: "cat dog chicken cat dog apple", 1: "cat dog apple banana",
             2: "cat cat cat cat cat dog dog dog dog"}
    rows = [(p, 100 * p + i, w, T0) for p, s in words.items() for i, w in enumerate(s.split())]
    first = [r for r in rows if (r[1] % 100) < 4]
    second = [r for r in rows if (r[1] % 100) >= 4]
    base = os.path.join(scratch, "log")
    work = os.path.join(scratch, "ledger")
    _write_parts(spark, base, "txn_log", [first, second])

    def run():
        stream = stream_table(spark, base, "txn_log", max_files_per_trigger=1)
        jobs.run_available(jobs.exactly_once_log_stream(stream, work, f"{work}/chk",
                                                        batches_per_bucket=2))

    run()
    _drop_last_commit(f"{work}/chk")
    run()
    ledger = KeyedLedger(f"{work}/ledger", ["batch_id"]).current(
        spark, f"batch_id bigint, cnt bigint, {jobs.MSG_BUCKET} bigint")
    assert {r.batch_id: r.cnt for r in ledger.collect()} == {0: 9, 1: 7, 2: 3}


def test_snapshots_stay_complete_on_replay(spark, scratch):
    sent = [(i, 1, i, s, T0) for i, s in enumerate(["a b", "b c", "c c"])]
    base = os.path.join(scratch, "feed")
    work = os.path.join(scratch, "snap")
    # A repeat delivery of sentence 0 arrives with the second part.
    _write_parts(spark, base, "sentence_feed", [sent[:2], sent[2:] + sent[:1]])

    def run():
        stream = stream_table(spark, base, "sentence_feed", max_files_per_trigger=1)
        jobs.run_available(jobs.word_count_snapshots(stream, f"{work}/counts", f"{work}/chk"))

    run()
    pub = SnapshotPublisher(f"{work}/counts")
    assert pub.complete_versions(spark) == [0, 1]
    _drop_last_commit(f"{work}/chk")
    run()
    assert pub.complete_versions(spark) == [0, 1]
    counts = {r.word: r.cnt for r in pub.read_latest(spark, jobs.COUNTS_SCHEMA).collect()}
    assert counts == {"a": 1, "b": 2, "c": 3}


def test_consume_once_never_reads_a_path_twice(spark, scratch):
    def drop(fid, path, minute, body):
        return (fid, path, T0 + dt.timedelta(minutes=minute), len(body.encode()), body)
    parts = [[drop(1, "in/a.txt", 0, "x\ty\nx\n"), drop(2, "in/c.log", 0, "x\n"),
              drop(3, "in/_u.txt", 0, "x\n")],
             [drop(4, "in/a.txt", 5, "z\n"), drop(5, "in/sub/b.txt", 5, "y\tz\n"),
              drop(6, "in/.h.txt", 5, "x\n"), drop(7, "in/sub/b.txt", 6, "q\n")]]
    base = os.path.join(scratch, "drops")
    work = os.path.join(scratch, "reader")
    _write_parts(spark, base, "text_drops", parts)

    def run():
        stream = stream_table(spark, base, "text_drops", max_files_per_trigger=1)
        jobs.run_available(jobs.consume_once_stream(stream, f"{work}/read", f"{work}/chk",
                                                    counts_root=f"{work}/counts"))

    run()
    _drop_last_commit(f"{work}/chk")
    run()
    read = KeyedLedger(f"{work}/read", ["path"]).current(spark, jobs.READ_FILES_SCHEMA)
    assert sorted(r.file_id for r in read.collect()) == [1, 5]
    counts = SnapshotPublisher(f"{work}/counts").read_latest(spark, jobs.COUNTS_SCHEMA)
    assert {r.word: r.cnt for r in counts.collect()} == {"x": 2, "y": 2, "z": 1}


def test_real_folder_is_read_once(spark, scratch):
    root = os.path.join(scratch, "watched")
    os.makedirs(os.path.join(root, "sub"))

    def put(rel, text):
        with open(os.path.join(root, rel), "w", encoding="utf-8") as fh:
            fh.write(text)

    put("a.txt", "x\ty\nx\n")
    put("sub/b.txt", "y\tz\n")
    put("c.log", "x\n")
    put("_u.txt", "x\n")
    put(".h.txt", "x\n")
    chk = os.path.join(scratch, "folder_chk")

    def counts(query_name):
        files = stream_text_folder(spark, root)
        words = explode_words(explode_lines(files, "body", keep=["path"]), "line", TAB,
                              keep=["path", "line_no"])
        q = (word_count(words).writeStream.outputMode("complete").format("memory")
             .queryName(query_name).option("checkpointLocation", chk)
             .trigger(availableNow=True).start())
        q.awaitTermination(300)
        return {r.word: r.cnt for r in spark.table(query_name).collect()}

    assert counts("first_poll") == {"x": 2, "y": 2, "z": 1}
    put("d.txt", "x\n")
    assert counts("second_poll") == {"x": 3, "y": 2, "z": 1}


def test_later_requests_see_newer_counts(spark, scratch):
    base = os.path.join(scratch, "live")
    work = os.path.join(scratch, "answers")
    feed = [[(0, 1, 0, "the cat", T0)], [(1, 1, 1, "the dog", T0)]]
    reqs = [[(10, "words", "the", "c", T0)], [(11, "words", "the", "c", T0)]]

    def ingest():
        stream = stream_table(spark, base, "sentence_feed", max_files_per_trigger=1)
        jobs.run_available(jobs.word_count_snapshots(stream, f"{work}/counts", f"{work}/ichk"))

    def answer():
        stream = stream_table(spark, base, "word_requests", max_files_per_trigger=1)
        jobs.run_available(jobs.request_answers_stream(stream, f"{work}/counts", f"{work}/out",
                                                       f"{work}/achk"))

    _write_parts(spark, base, "sentence_feed", feed[:1])
    _write_parts(spark, base, "word_requests", reqs[:1])
    ingest()
    answer()
    _write_parts(spark, base, "sentence_feed", feed[1:])
    _write_parts(spark, base, "word_requests", reqs[1:])
    ingest()
    answer()
    got = KeyedLedger(f"{work}/out", ["request_id"]).current(spark, jobs.ANSWERS_SCHEMA)
    assert {r.request_id: r.total for r in got.collect()} == {10: 1, 11: 2}


def test_stream_reader_accepts_a_single_file(spark, data_root):
    single = stream_table(spark, os.path.join(data_root, "sf0.001"), "stream_channels")
    assert single.isStreaming


def test_source_batch_ledger_replaces_replayed_batches(spark, scratch):
    parts = _tick_parts()
    base = os.path.join(scratch, "ledger_in")
    work = os.path.join(scratch, "ledger_out")
    _write_parts(spark, base, "tick_stream", parts)

    def run():
        stream = stream_table(spark, base, "tick_stream", max_files_per_trigger=1)
        jobs.run_available(jobs.source_batch_ledger_stream(stream, work, f"{work}/chk",
                                                           batches_per_bucket=2))

    run()
    _drop_last_commit(f"{work}/chk")
    run()
    got = KeyedLedger(f"{work}/batches", ["source_id", "batch_id"]).current(
        spark, jobs.SOURCE_BATCH_SCHEMA)
    pdf = pd.DataFrame([r for p in parts for r in p], columns=[f.name for f in SCHEMAS["tick_stream"]])
    msgs = pdf.groupby("msg_id").agg(source_id=("source_id", "max"), batch_id=("batch_id", "max"),
                                     num=("num", "max"), attempt=("attempt", "max")).reset_index()
    expected = {(int(k[0]), int(k[1])): (len(g), int(g["num"].fillna(0).sum()), int(g["attempt"].max()) + 1)
                for k, g in msgs.groupby(["source_id", "batch_id"])}
    assert {(r.source_id, r.batch_id): (r.n_msgs, r.total, r.attempts) for r in got.collect()} == expected
