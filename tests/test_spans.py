"""Spans over points against comparisons of all pairs, and the jobs built on them with cases made up here."""

from __future__ import annotations

import random
from datetime import date, datetime

from ledgerflow.operators.spans import with_least_over
from ledgerflow.plans.requests import daily_answers


def test_least_value_of_overlapping_spans(spark):
    rnd = random.Random(4)
    points = [(k, at) for k in "ab" for at in range(0, 900, 3)]
    # Short, long and nested spans, repeated ones, some that cover nothing, and a key without points.
    spans = [(rnd.choice("aabc"), at, at + rnd.choice([-1, 0, 1, 40, 500]), rnd.randint(0, 99)) for at in rnd.choices(range(-50, 900), k=120)]
    spans += [*spans[:5], ("a", None, 9, 0), ("b", 9, None, 0)]
    spans = [s for s in spans if not (s[0] == "b" and s[1] is not None and s[1] > 300)]
    found = with_least_over(spark.createDataFrame(points, "k string, at bigint"), spark.createDataFrame(spans, "k string, lo bigint, hi bigint, v int"),
                            "k", "at", "lo", "hi", "v", "least").collect()
    expected = {(k, at): min((v for key, lo, hi, v in spans if key == k and None not in (lo, hi) and lo <= at <= hi), default=None) for k, at in points}
    assert len(found) == len(points)
    assert {(r["k"], r["at"]): r["least"] for r in found} == expected
    assert None in expected.values()


def test_points_without_spans(spark):
    none = spark.createDataFrame([], "k string, lo bigint, hi bigint, v int")
    found = with_least_over(spark.createDataFrame([("a", 1), ("b", 2)], "k string, at bigint"), none, "k", "at", "lo", "hi", "v", "least")
    assert sorted(map(tuple, found.collect())) == [("a", 1, None), ("b", 2, None)]


def test_answers_grow_from_day_to_day(spark):
    # Made-up sentences and requests; nothing happens on the 3rd.
    sentences = spark.createDataFrame([("a b a", datetime(2026, 5, 1, 9)), ("a", datetime(2026, 5, 2, 23, 59, 59)), (None, datetime(2026, 5, 4))],
                                      "sentence string, emitted_at timestamp")
    reqs = spark.createDataFrame([(1, "words", "a b a", datetime(2026, 5, 1, 12)), (2, "words", "c", datetime(2026, 5, 2)), (3, "words", None, datetime(2026, 5, 5)),
                                  (4, "hello", "a", datetime(2026, 5, 6))], "request_id bigint, fn string, args string, requested_at timestamp")
    found = {(r["request_id"], r["asked_on"].day): r["total"] for r in daily_answers(sentences, reqs).collect()}
    assert found == {(1, 1): 5, (1, 2): 7, (1, 4): 7, (1, 5): 7, (2, 2): 0, (2, 4): 0, (2, 5): 0, (3, 5): 0}
    assert daily_answers(sentences, reqs).first()["asked_on"].__class__ is date
