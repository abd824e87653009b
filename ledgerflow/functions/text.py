"""Tokenizer and line-splitting expressions, evaluated in the JVM.

The word split follows the classic Java ``String.split(sep)`` rule: empty
tokens at the end are dropped, leading and inner empty tokens are kept, an
empty string gives one empty token and a string of separators only gives none.
Case, punctuation and Unicode are left as written. A null input gives a null
array, which ``posexplode`` turns into no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAB = "\t"
SPACE = " "

# Line terminators of a text file: CRLF, LF or a lone CR.
LINE_BREAK = "\\r\\n|\\n|\\r"
BYTE_ORDER_MARK = "﻿"


def _quoted(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    return "\\Q" + sep + "\\E"


def split_words(col: Column | str, sep: str = SPACE) -> Column:
    """Array of tokens of ``col`` split at every ``sep``, trailing empties dropped."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.rtrim(c, F.lit(sep))
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _quoted(sep), -1))
    )


def split_lines(body: Column | str) -> Column:
    """Array of the lines of a file body.

    Lines end at CRLF, LF or CR; a line end at the very end adds no line; an
    empty body has no lines; a leading byte-order mark is dropped.
    """
    b = F.col(body) if isinstance(body, str) else body
    no_bom = F.regexp_replace(b, "^" + BYTE_ORDER_MARK, "")
    no_last_break = F.regexp_replace(no_bom, "(?:" + LINE_BREAK + ")\\z", "")
    return (
        F.when(b.isNull() | (no_bom == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(no_last_break, LINE_BREAK, -1))
    )


def explode_words(df: DataFrame, col: str, sep: str = SPACE, pos: str = "pos",
                  word: str = "word", keep: list[str] | None = None) -> DataFrame:
    """One row per token of ``col``: the ``keep`` columns, ``pos`` (0-based) and ``word``."""
    keep = keep if keep is not None else [c for c in df.columns if c != col]
    return df.select(*keep, F.posexplode(split_words(col, sep)).alias(pos, word)) \
        .withColumn(pos, F.col(pos).cast("bigint"))


def explode_lines(df: DataFrame, body: str = "body", line_no: str = "line_no",
                  line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per line of ``body``: the ``keep`` columns, ``line_no`` (0-based) and ``line``."""
    keep = keep if keep is not None else [c for c in df.columns if c != body]
    return df.select(*keep, F.posexplode(split_lines(body)).alias(line_no, line)) \
        .withColumn(line_no, F.col(line_no).cast("bigint"))
