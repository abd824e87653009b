"""Streams take every file that arrives, whatever its date."""

from __future__ import annotations

import os
import time
from datetime import datetime

from ledgerflow.plans import streams, ticks
from ledgerflow.sources.tables import SCHEMAS, stream_table
from ledgerflow.streaming import jobs
from ledgerflow.streaming.sinks import KeyedLedger


def test_old_dated_part_is_read_after_a_restart(spark, scratch):
    folder = f"{scratch}/word_requests.parquet"

    def land(request_id: int, days_old: int) -> None:
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        row = [(request_id, "words", "a", "c", None)]
        spark.createDataFrame(row, SCHEMAS["word_requests"]).coalesce(1).write.mode("append").parquet(folder)
        at = time.time() - 86400 * days_old
        for name in set(os.listdir(folder)) - before:
            os.utime(f"{folder}/{name}", (at, at))

    def drain() -> list[int]:
        taken = stream_table(spark, scratch, "word_requests").select("request_id")
        jobs.run_available(jobs.intake(taken, f"{scratch}/out", f"{scratch}/checkpoint"))
        return sorted(r[0] for r in spark.read.parquet(f"{scratch}/out").collect())

    land(1, 0)
    assert drain() == [1]
    land(2, 9)
    land(3, 4000)
    assert drain() == [1, 2, 3]


def test_live_answers_come_from_counts(spark, data_root):
    answers = streams.live_request_answers(spark, f"{data_root}/sf0.001").collect()
    assert answers and min(r["snapshot_version"] for r in answers) >= 0
    assert any(r["total"] for r in answers)


def test_nothing_to_quarantine(spark, scratch):
    at = datetime(2026, 3, 2)
    spark.createDataFrame([(1, 1, 0, 5, "main", 0, 0, at, at)], SCHEMAS["tick_stream"]).write.parquet(f"{scratch}/tick_stream.parquet")
    spark.createDataFrame([("main", "all", 1, True, at)], SCHEMAS["stream_channels"]).write.parquet(f"{scratch}/stream_channels.parquet")
    assert ticks.tick_quarantine(spark, scratch).collect() == []
    assert [r["outcome"] for r in ticks.range_ack_validation(spark, scratch).collect()] == ["fail"]


def test_message_first_delivered_earlier_than_known_moves(spark, scratch):
    """An earlier delivery that arrives in a later part moves its message, also if its old hour is left empty."""
    folder, work = f"{scratch}/tick_stream.parquet", f"{scratch}/work"

    def drain(msg_id: int, value: int, hour: int, second: int = 0, again: bool = False) -> dict[int, int]:
        at = datetime(2026, 3, 2, hour, 0, second)
        row = [(msg_id, 1, msg_id, value, "main", 0, 0, datetime(2026, 3, 2), at)]
        spark.createDataFrame(row, SCHEMAS["tick_stream"]).coalesce(1).write.mode("append").parquet(folder)
        for _ in range(1 + again):
            jobs.run_available(jobs.running_total_stream(
                stream_table(spark, scratch, "tick_stream"), work, f"{scratch}/checkpoint", ("first_delivered_at", "msg_id")))
            last = max(int(n) for n in os.listdir(f"{scratch}/checkpoint/commits") if n.isdigit())
            if again:
                # Without its commit marker the last micro-batch is run again.
                for name in (str(last), f".{last}.crc"):
                    if os.path.exists(f"{scratch}/checkpoint/commits/{name}"):
                        os.remove(f"{scratch}/checkpoint/commits/{name}")
                again = False
        return {r["msg_id"]: r["total"] for r in KeyedLedger(f"{work}/totals", ["msg_id"]).current(spark, jobs.TOTALS_SCHEMA).collect()}

    assert drain(1, 100, 10) == {1: 100}
    assert drain(1, 100, 5, again=True) == {1: 100}
    assert drain(2, 1, 10, second=1) == {1: 100, 2: 101}
    assert drain(3, 10, 8) == {1: 100, 2: 111, 3: 110}
