"""The keyed ledger: merged folders hold the newest entries, and there are few of them."""

from __future__ import annotations

import os

from ledgerflow.streaming.sinks import KeyedLedger

SCHEMA = "id bigint, value string"


def folders(root: str) -> int:
    return sum(len([f for f in os.listdir(f"{root}/{level}") if f.startswith("lf_mb=")]) for level in os.listdir(root))


def test_many_micro_batches_leave_few_folders(spark, scratch):
    ledger, want, most = KeyedLedger(f"{scratch}/a", ["id"], fan=3), {}, 0
    for mb in range(90):
        rows = [(mb % 7, f"v{mb}"), (100 + mb, None)]
        want |= dict(rows)
        ledger.write(spark.createDataFrame(rows, SCHEMA).coalesce(1), mb, sort_by=["id"] if mb % 2 else [])
        most = max(most, folders(f"{scratch}/a"))
    assert {r.id: r.value for r in ledger.current(spark, SCHEMA).collect()} == want
    assert {r.id: r.value for r in ledger.current(spark, SCHEMA, where="id < 5").collect()} == {k: v for k, v in want.items() if k < 5}
    # Three folders for each of five levels, and those that readers may still use.
    assert most <= 18


def test_repeated_write_and_restart_change_nothing(spark, scratch):
    def write(ledger, mb, value):
        ledger.write(spark.createDataFrame([(1, value), (mb, "own")], SCHEMA).coalesce(1), mb)

    ledger = KeyedLedger(f"{scratch}/b", ["id"], fan=2)
    for mb in range(10, 16):
        write(ledger, mb, f"v{mb}")
        # A new process repeats the micro-batch; before it, the earlier entries still stand.
        ledger = KeyedLedger(f"{scratch}/b", ["id"], fan=2)
        earlier = {r.id: r.value for r in ledger.current(spark, SCHEMA, before=mb).collect()}
        assert earlier.get(1) == (f"v{mb - 1}" if mb > 10 else None)
        write(ledger, mb, f"v{mb}")
        found = {r.id: r.value for r in ledger.current(spark, SCHEMA).collect()}
        assert found == {1: f"v{mb}"} | {m: "own" for m in range(10, mb + 1)}


def test_unfinished_merge_is_not_read(spark, scratch):
    ledger = KeyedLedger(f"{scratch}/c", ["id"], fan=2)
    for mb in range(3):
        ledger.write(spark.createDataFrame([(1, f"v{mb}")], SCHEMA).coalesce(1), mb)
    os.remove(f"{scratch}/c/lf_level=1/lf_mb=1/_SUCCESS")
    again = KeyedLedger(f"{scratch}/c", ["id"], fan=2)
    assert [r.value for r in again.current(spark, SCHEMA, before=2).collect()] == ["v1"]
    assert [r.value for r in again.current(spark, SCHEMA).collect()] == ["v2"]
