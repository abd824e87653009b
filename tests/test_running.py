"""Distributed running aggregates against a brute-force pandas model.

The inputs are built here with one key holding most rows, null keys and null
values, so that bucket carries, hot keys and null groups are all exercised.
"""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.text import explode_words
from ledgerflow.operators.aggregate import word_count
from ledgerflow.operators.running import _is_busy, order_buckets, previous_value, rank0, running_agg, running_total


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None, "c"])
        val = None if rnd.random() < 0.05 else rnd.randint(-50, 2**31)
        out.append((key, i * 3 + rnd.randint(0, 2), i, val))
    return out


SCHEMA = "k string, t bigint, id bigint, v bigint"


def _model(rows, kind, exclusive=False, descending=False):
    pdf = pd.DataFrame(rows, columns=["k", "t", "id", "v"])
    pdf["kk"] = pdf["k"].fillna("<null>")
    pdf = pdf.sort_values(["kk", "t", "id"], ascending=not descending)
    out = {}
    for _, g in pdf.groupby("kk", sort=False):
        acc = None
        for r in g.itertuples():
            before = acc
            v = None if pd.isna(r.v) else int(r.v)
            if kind == "sum":
                acc = (acc or 0) + (v or 0)
            elif kind == "min":
                acc = v if acc is None else (acc if v is None else min(acc, v))
            elif kind == "last":
                acc = v if v is not None else acc
            out[r.id] = before if exclusive else acc
    return out


@pytest.mark.parametrize("buckets", [1, 7, 40])
def test_running_sum_matches_model(spark, buckets):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = running_total(df, "v", ["t", "id"], ["k"], n_buckets=buckets)
    result = {r.id: r.total for r in got.collect()}
    assert result == _model(rows, "sum")


def test_global_running_sum_and_rank(spark):
    rows = _rows(1500, seed=3)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: r.total for r in running_total(df, "v", ["t", "id"], n_buckets=9).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "id", "v"]).sort_values(["t", "id"])
    expected = dict(zip(pdf["id"], pdf["v"].fillna(0).astype("int64").cumsum()))
    assert got == expected
    ranks = {r.id: r.rank for r in rank0(df, ["t", "id"], ["k"]).collect()}
    pdf["kk"] = pdf["k"].fillna("<null>")
    pdf["rank"] = pdf.groupby("kk").cumcount()
    assert ranks == dict(zip(pdf["id"], pdf["rank"]))


def test_suffix_minimum_and_previous_value(spark):
    rows = _rows(1200, seed=11)
    df = spark.createDataFrame(rows, SCHEMA)
    suffix = running_agg(df, "v", ["t", "id"], ["k"], out="m", kind="min", exclusive=True,
                         descending=True, n_buckets=6)
    assert {r.id: r.m for r in suffix.collect()} == _model(rows, "min", True, True)
    prev = previous_value(df, "v", ["t", "id"], ["k"], out="p")
    assert {r.id: r.p for r in prev.collect()} == _model(rows, "last", True)


def test_sum_passes_32_bits(spark):
    df = spark.range(0, 65537).selectExpr("id AS t", "id", "id AS v")
    top = running_total(df, "v", ["t"], n_buckets=5).agg({"total": "max"}).collect()[0][0]
    assert top == 2147516416


def test_no_single_partition_window_on_rows(spark):
    df = spark.createDataFrame(_rows(200), SCHEMA)
    plan = running_total(df, "v", ["t", "id"])._jdf.queryExecution().executedPlan().toString()
    # The row-level window is partitioned by the bucket; only the small bucket
    # table is ever windowed without keys.
    assert "_lf_bucket" in plan


def test_running_values_need_no_join(spark):
    df = spark.createDataFrame(_rows(200), SCHEMA)
    plan = running_total(df, "v", ["t", "id"], ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Join" not in plan


def _rows_with_rare_keys():
    return _rows(2000, seed=5) + [(f"rare{i % 700}", i * 3, 2000 + i, i % 11 or None) for i in range(2100)]


@pytest.mark.parametrize("kind, exclusive, descending", [
    ("sum", False, False), ("min", True, True), ("last", True, False), ("last", False, True)])
def test_stored_rows_with_busy_rare_and_null_keys(spark, kind, exclusive, descending):
    rows = _rows_with_rare_keys()
    got = running_agg(spark.createDataFrame(rows, SCHEMA), "v", ["t", "id"], ["k"], "out", kind, exclusive, descending, materialize=True)
    assert got.columns == ["k", "t", "id", "v", "out"]
    # A sum begins with 0, the others with null.
    expected = {i: v or 0 if kind == "sum" else v for i, v in _model(rows, kind, exclusive, descending).items()}
    assert {r.id: r.out for r in got.collect()} == expected


def test_only_the_most_frequent_keys_are_busy(spark):
    df = spark.createDataFrame(_rows_with_rare_keys(), SCHEMA)
    busy = {r.k for r in df.where(_is_busy(df, ["k"])).select("k").distinct().collect()}
    assert {"hot", "a", "b", "c", None} <= busy and len(busy) <= 80


def test_results_do_not_depend_on_partitioning(spark):
    rows = _rows(800, seed=21)
    results = []
    for parts in (1, 13):
        df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        totals = {r.id: r.total for r in running_total(df, "v", ["t", "id"], ["k"]).collect()}
        words = explode_words(df.selectExpr("id", "concat_ws(' ', k, k, cast(v % 7 as string)) AS s"),
                              "s", " ", keep=["id"])
        counts = {r.word: r.cnt for r in word_count(words).collect()}
        results.append((totals, counts))
    assert results[0] == results[1]


@pytest.mark.parametrize("buckets", [50, 5000])
def test_more_buckets_are_smaller_ones(spark, buckets):
    rows = 200_000
    df = order_buckets(spark.range(rows), F.col("id"), buckets, out="bucket")
    largest = df.groupBy("bucket").count().agg(F.max("count")).first()[0]
    assert largest <= 1.5 * rows / buckets
