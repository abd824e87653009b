"""Jobs whose exact rows are left open: routing, approximate counts, user code
and live answers. Each is checked against a brute-force count or its
built-in twin."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.approx import heavy_hitters
from ledgerflow.plans import approx, inputs, log, routing, streams, ticks


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_round_robin_shards_are_even(spark, small):
    shards = routing.round_robin_shards(spark, small)
    n_msgs = inputs.messages(spark, small).count()
    assert shards.count() == n_msgs and shards.select("msg_id").distinct().count() == n_msgs
    sizes = [r["count"] for r in shards.groupBy("shard").count().collect()]
    assert len(sizes) == 3 and all(0.9 * n_msgs / 3 <= s <= 1.1 * n_msgs / 3 for s in sizes)


def test_channel_shards_keep_channels_together(spark, small):
    out = routing.channel_shards(spark, small).collect()
    assert all(r.n_shards == 1 for r in out)
    assert sum(r.cnt for r in out) == inputs.messages(spark, small).count()
    assert any(r.channel is None for r in out)


def test_channel_routing_follows_grouping(spark, small):
    routed = routing.channel_routing(spark, small)
    settings = {r.channel: (r.grouping, r.n_tasks) for r in inputs.channels(spark, small).collect()}
    per_msg = routed.groupBy("msg_id", "channel", "grouping").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("consumer").alias("d"),
        F.max("consumer").alias("top"), F.min("consumer").alias("low")).collect()
    for r in per_msg:
        grouping, n = settings[r.channel]
        assert r.grouping == grouping and 0 <= r.low and r.top < n
        assert r.n == (n if grouping == "all" else 1)
        if grouping == "global":
            assert r.top == 0
    fields = routed.where(F.col("grouping") == "fields").join(
        inputs.messages(spark, small).select("msg_id", "num"), "msg_id")
    assert fields.groupBy("channel", "num").agg(F.countDistinct("consumer").alias("d")) \
        .where("d > 1").count() == 0


def test_task_local_sums_end_at_task_totals(spark, small):
    out = routing.task_local_sums(spark, small)
    assert out.count() == inputs.messages(spark, small).count()
    timed = out.join(inputs.messages(spark, small).select("msg_id", "emitted_at"), "msg_id")
    last = timed.groupBy("task").agg(
        F.max_by("task_total", F.struct("emitted_at", "msg_id")).alias("last_total"),
        F.coalesce(F.sum("num"), F.lit(0)).alias("routed"))
    assert all(r.last_total == r.routed for r in last.collect())


def test_approx_distinct_words_within_two_percent(spark, small):
    est = approx.approx_distinct_words(spark, small).collect()[0].est_words
    from ledgerflow.plans.files import merged_words
    exact = merged_words(spark, small).select("word").distinct().count()
    assert abs(est - exact) <= 0.02 * exact


def test_approx_channel_messages_within_two_percent(spark, small):
    est = {r.channel: r.est_msgs for r in approx.approx_channel_messages(spark, small).collect()}
    exact = {r.channel: r["count"] for r in inputs.messages(spark, small).groupBy("channel").count().collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[c] - exact[c]) <= max(0.02 * exact[c], 0.5) for c in exact)


def test_heavy_hitters_bounds_on_skewed_words(spark):
    rnd = random.Random(5)
    words = ["the"] * 3000 + ["a"] * 600 + ["b"] * 450 + ["c"] * 380
    words += [f"w{rnd.randint(0, 40000)}" for _ in range(95570)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    n = len(words)
    got = {r.word: r.est_cnt for r in heavy_hitters(df, "word", 0.005, k=300).collect()}
    exact = {r.word: r["count"] for r in df.groupBy("word").count().collect()}
    for w, c in exact.items():
        if c >= 0.005 * n:
            assert w in got
    for w, e in got.items():
        assert exact[w] <= e <= exact[w] + n / 301
        assert exact[w] >= 0.004 * n


def test_approx_heavy_words_against_exact(spark, small):
    got = {r.word: r.est_cnt for r in approx.approx_heavy_words(spark, small).collect()}
    counts = {r.word: r.cnt for r in inputs.sentence_counts(spark, small).collect()}
    n = sum(counts.values())
    assert {w for w, c in counts.items() if c >= 0.005 * n} <= set(got)
    assert all(counts[w] <= e <= counts[w] + 0.001 * n and counts[w] >= 0.004 * n
               for w, e in got.items())


def test_live_answers_use_a_complete_snapshot(spark, small):
    out = streams.live_request_answers(spark, small)
    reqs = inputs.requests(spark, small).where(F.col("fn") == "words").count()
    assert out.count() == reqs
    final = {r.request_id: r.total for r in streams.queryable_word_count(spark, small).collect()}
    for r in out.collect():
        if r.snapshot_version >= 0:
            assert r.total <= final[r.request_id]
