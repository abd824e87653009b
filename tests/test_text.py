"""Tokenizer and line-splitting rules, against hand cases and a plain-Python model."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.functions.text import split_lines, split_words


def java_split(s: str | None, sep: str) -> list[str] | None:
    """Model of the classic split rule: trailing empty tokens dropped."""
    if s is None:
        return None
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_lines(body: str) -> list[str]:
    if body.startswith("﻿"):
        body = body[1:]
    if body == "":
        return []
    body = re.sub(r"(\r\n|\n|\r)\Z", "", body)
    return re.split(r"\r\n|\n|\r", body)


def _split(spark, values, sep):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", split_words("s", sep).alias("w")).orderBy("i").collect()
    return [r.w for r in rows]


def test_tab_cases(spark):
    cases = {
        "a\tb\t\t": ["a", "b"],
        "\ta\t\tb": ["", "a", "", "b"],
        "": [""],
        "\t\t": [],
        "A a,\tb": ["A a,", "b"],
    }
    got = _split(spark, list(cases), "\t")
    assert got == list(cases.values())


def test_space_cases(spark):
    cases = {
        " a  b ": ["", "a", "", "b"],
        "   ": [],
        "the cow\tjumped": ["the", "cow\tjumped"],
        "x": ["x"],
    }
    assert _split(spark, list(cases), " ") == list(cases.values())
    assert _split(spark, [None], " ") == [None]


def test_regex_characters_are_literal(spark):
    assert _split(spark, ["a.b|c"], ".") == [["a", "b|c"]]
    assert _split(spark, ["a|b|"], "|") == [["a", "b"]]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "B", " ", "\t", "é", "x"]), max_size=12),
                min_size=1, max_size=30))
def test_split_matches_model(spark, values):
    for sep in (" ", "\t"):
        assert _split(spark, values, sep) == [java_split(v, sep) for v in values]


def test_line_cases(spark):
    bodies = ["a\nb\n", "a\r\nb", "a\rb\r\n", "", "﻿x\ny", "\n", "\n\n", "a\r\r\n",
              "﻿", "only"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, b string")
    got = [r.l for r in df.select("i", split_lines("b").alias("l")).orderBy("i").collect()]
    assert got == [model_lines(b) for b in bodies]
