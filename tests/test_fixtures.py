"""Small hand-built inputs of the classic counting demos and their known answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.functions.scalar import concat_prefix, is_even, map_get_default, remainder_flag
from ledgerflow.functions.text import TAB, explode_words
from ledgerflow.operators.aggregate import (combine_partials, count_partial, merge_count_maps,
                                            sum_by_key, sum_global, word_count, word_count_maps)
from ledgerflow.operators.running import running_total
from ledgerflow.operators.sharding import fan_out_all, shard_balanced, shard_by_key
from ledgerflow.operators.validate import ack_outcomes
from ledgerflow.sources.batching import cyclic_batches, fixed_size_batches, partition_batches
from ledgerflow.sources.counters import counter_sequence, counter_stream, keyed_counter
from ledgerflow.streaming.jobs import run_available

FIVE_SENTENCES = [
    "the cow jumped over the moon",
    "the man went to the store and bought some candy",
    "four score and seven years ago",
    "how many apples can you eat",
    "to be or not to be the person",
]


def _counts(spark):
    feed = spark.createDataFrame(list(enumerate(FIVE_SENTENCES)), "seq long, sentence string")
    return word_count(explode_words(feed, "sentence", " ", keep=["seq"]))


def test_running_sum_of_counter(spark):
    df = spark.range(5).selectExpr("id AS seq", "id AS num")
    got = [r.total for r in running_total(df, "num", ["seq"]).orderBy("seq").collect()]
    assert got == [0, 1, 3, 6, 10]


def test_two_counters_merged(spark):
    a = spark.range(5).selectExpr("id AS num")
    assert sum_global(a.unionByName(a)).collect()[0].total == 20
    assert a.unionByName(a).count() == 10


def test_keyed_sums_and_shards(spark):
    df = spark.range(6).selectExpr("id AS seq", "id AS num").withColumn("flag", remainder_flag("num"))
    runs = running_total(df, "num", ["seq"], ["flag"]).orderBy("seq").collect()
    assert [r.total for r in runs if r.flag == 0] == [0, 2, 6]
    assert [r.total for r in runs if r.flag == 1] == [1, 4, 9]
    shards = shard_by_key(df, ["flag"], 3).groupBy("flag").agg(F.countDistinct("shard").alias("n"))
    assert all(r.n == 1 for r in shards.collect())
    sums = {r.flag: r.total for r in sum_by_key(df, ["flag"]).collect()}
    assert sums == {0: 6, 1: 9}


def test_fan_out_and_balanced_shards(spark):
    df = spark.range(6).selectExpr("id AS msg_id", "id AS num")
    fanned = fan_out_all(df, 3)
    assert fanned.count() == 18
    assert {r.consumer: r.s for r in fanned.groupBy("consumer").agg(F.sum("num").alias("s")).collect()} \
        == {0: 15, 1: 15, 2: 15}
    sharded = shard_balanced(df, 3)
    assert sharded.count() == 6 and sharded.agg(F.sum("num")).collect()[0][0] == 15


def test_ack_range(spark):
    df = spark.range(30).selectExpr("id AS msg_id", "id AS num")
    out = ack_outcomes(df).groupBy("outcome").count().collect()
    assert {r.outcome: r["count"] for r in out} == {"ack": 11, "fail": 19}
    nulls = spark.createDataFrame([(1, None)], "msg_id long, num long")
    assert ack_outcomes(nulls).collect()[0].outcome == "fail"


def test_even_filter_and_parity_of_negatives(spark):
    df = spark.createDataFrame([(-3,), (-2,), (0,), (5,), (None,)], "num long")
    flags = [r.f for r in df.select(remainder_flag("num").alias("f")).collect()]
    assert flags == [-1, 0, 0, 1, None]
    assert sorted(r.num for r in df.where(is_even("num")).collect()) == [-2, 0]


def test_fixed_and_cyclic_batches(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "seq long, sentence int")
    batched = fixed_size_batches(df, ["seq"], size=1).orderBy("seq").collect()
    assert [r.batch_id for r in batched] == [0, 1, 2]
    assert [r.sentence for r in batched if r.sentence % 2 == 0] == [2]
    one = spark.createDataFrame([(0, 1)], "seq long, sentence int")
    cyc = cyclic_batches(one, ["seq"], size=1, passes=4).collect()
    assert sorted(r.batch_id for r in cyc) == [0, 1, 2, 3] and all(r.sentence == 1 for r in cyc)


def test_transactional_batches(spark):
    words = {0: "cat dog chicken cat dog apple", 1: "cat dog apple banana",
             2: "cat cat cat cat cat dog dog dog dog"}
    rows = [(p, i, w) for p, s in words.items() for i, w in enumerate(s.split())]
    log = spark.createDataFrame(rows, "log_part long, log_offset long, word string")
    batched = partition_batches(log).withColumn("shard", F.pmod("log_offset", F.lit(5)))
    counts = combine_partials(count_partial(batched)).orderBy("batch_id").collect()
    assert [r.cnt for r in counts] == [9, 7, 3]
    totals = running_total(spark.createDataFrame([(r.batch_id, r.cnt) for r in counts],
                                                 "batch_id long, cnt long"), "cnt", ["batch_id"])
    assert [r.total for r in totals.orderBy("batch_id").collect()] == [9, 16, 19]


def test_greeting_and_maps(spark):
    df = spark.createDataFrame([(1, "aaaaa"), (2, None), (3, "")], "request_id long, args string")
    got = [r.r for r in df.select(concat_prefix("args").alias("r")).orderBy("request_id").collect()]
    assert got == ["hello1 aaaaa", None, "hello1 "]
    words = explode_words(spark.createDataFrame([(0, "x\ty"), (0, "x"), (1, "y\tz")],
                                                "batch_id long, line string"),
                          "line", TAB, keep=["batch_id"])
    maps = word_count_maps(words, ["batch_id"])
    assert all(len(r.counts) == 1 for r in maps.collect())
    merged = {r.word: r.cnt for r in merge_count_maps(maps, "counts").collect()}
    assert merged == {"x": 2, "y": 2, "z": 1}
    m = spark.createDataFrame([({"the": 3},)], "m map<string,bigint>")
    row = m.select(map_get_default("m", "the").alias("a"), map_get_default("m", "cat").alias("b")).collect()[0]
    assert (row.a, row.b) == (3, 0)


def test_counter_sources(spark, scratch):
    got = [r.total for r in running_total(counter_sequence(spark, 5, 3), "num", ["seq"])
           .orderBy("seq").collect()]
    assert got == [0, 1, 3, 6, 10]
    flags = {r.num: r.flag for r in keyed_counter(spark, 4).collect()}
    assert flags == {0: 0, 1: 1, 2: 0, 3: 1}
    out, chk = f"{scratch}/counter", f"{scratch}/counter_chk"
    for _ in range(2):
        writer = (counter_stream(spark, rows_per_batch=7).writeStream.format("parquet")
                  .option("path", out).option("checkpointLocation", chk))
        run_available(writer)
    nums = sorted(r.num for r in spark.read.parquet(out).collect())
    assert nums == list(range(len(nums))) and len(nums) >= 7
