"""Streams whose later input takes back or adds to what earlier input gave, over stops and repeated micro-batches."""

from __future__ import annotations

import os
import random
from datetime import datetime

from ledgerflow.plans import streams
from ledgerflow.sources.tables import SCHEMAS, stream_table
from ledgerflow.streaming import jobs
from ledgerflow.streaming.sinks import KeyedLedger

AT = datetime(2026, 3, 2)


def forget_last_commit(checkpoint: str) -> None:
    """Makes the last micro-batch run again at the next start."""
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def plain_totals(rows):
    batches = {}
    for msg, source, batch, attempt, num, _ in rows:
        batches.setdefault((source, batch), {}).setdefault(attempt, {})[msg] = num or 0
    out = {}
    for (source, _), attempts in batches.items():
        last = attempts[max(attempts)]
        old = out.get(source, (0, 0, 0, 0))
        out[source] = tuple(map(sum, zip(old, (1, len(attempts) > 1, len(last), sum(last.values())))))
    return out


def test_totals_of_rebuilt_batches_in_any_order(spark, scratch):
    rng, rows = random.Random(4), []
    for source in range(3):
        for batch in range(8):
            for attempt in range(rng.choice([1, 1, 2, 3])):
                rows += [(100 * batch + m, source, batch, attempt, rng.choice([None, 2**33, m]), AT) for m in rng.sample(range(6), 4)]
    rows += rows[:9]
    rng.shuffle(rows)
    taken = []
    for part in (rows[:40], rows[40:41], rows[41:90], rows[90:]):
        spark.createDataFrame(part, SCHEMAS["rebuilt_batches"]).coalesce(1).write.mode("append").parquet(f"{scratch}/rebuilt_batches.parquet")
        taken += part
        for _ in range(2):
            jobs.run_available(jobs.revised_totals_stream(stream_table(spark, scratch, "rebuilt_batches"), f"{scratch}/work", f"{scratch}/checkpoint", 3))
            found = KeyedLedger(f"{scratch}/work/sources", ["source_id"]).current(spark, jobs.REVISED_TOTALS_SCHEMA)
            assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain_totals(taken)
            forget_last_commit(f"{scratch}/checkpoint")


def test_files_that_keep_landing_are_counted_once(spark, scratch):
    def land(name: str, text: str) -> None:
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)

    def count() -> dict:
        found = streams.watched_folder_counts(spark, f"{scratch}/in", f"{scratch}/counts", f"{scratch}/checkpoint")
        return {r.word: r.cnt for r in found.collect()}

    land("a/b/1.txt", "﻿x\ty\t\t\r\n\r\nx")
    land("2.TXT", "x")
    land("a/3.tmp", "x")
    land("4.txt", "")
    assert count() == {"x": 2, "y": 1, "": 1}
    land("c/5.txt", "\tx \n")
    forget_last_commit(f"{scratch}/checkpoint")
    assert count() == {"x": 2, "y": 1, "": 2, "x ": 1}
    assert count() == {"x": 2, "y": 1, "": 2, "x ": 1}
