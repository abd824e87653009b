"""Text statistics and a decision list of quality rules learned from labelled documents.

Rules are conjunctions of thresholds on a few statistics, such as "more than
0.4 symbols per word and under 90 words". Each is grown condition by condition
on two thirds of the labelled documents, cut back on the rest, and kept if it
is right there clearly more often than wrong; documents it covers are set aside before
the next one (sequential covering). Learning ends when no rule is left that
holds up on the rest. The result is an ordered ``CASE WHEN`` expression.
Learning reads only counts per threshold, which Spark computes over all
labelled documents. Thresholds are quantiles of the bad documents still left
and of the good ones, so kinds of bad text are told apart however rare they are.

A null text has no words; all its statistics are 0.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Statistics the rules may use; each is 0 for a text without words.
FEATURES = ("n_words", "word_length", "symbol_share", "dup_line_share", "repeat_share")
#: Quantiles taken of each statistic, for bad and for good documents.
THRESHOLDS = 16


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float


def with_statistics(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of ``text``, for whole texts.

    n_dup_lines counts lines with a word that equal an earlier line, and
    n_repeat_words the words inside three-word runs that occur twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, " \t\x0b\x0c\r", "") != "")
    docs = docs.withColumn("_words", F.filter(F.split(text, SPACE), lambda w: w != "")).withColumn("_lines", lines)
    runs = F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.xxhash64(
        F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))
    docs = docs.withColumn("_runs", F.when(F.size("_words") >= 3, runs).otherwise(F.expr("array(0L)")))
    placed = F.array_sort(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    docs = docs.withColumn("_placed", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed))
    repeated = F.filter("_placed", lambda x, i: (x["run"] == F.get("_placed", i - 1)["run"]).eqNullSafe(True)
                        | (x["run"] == F.get("_placed", i + 1)["run"]).eqNullSafe(True))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    return (docs.withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.char_length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"))
            .withColumn("n_symbols", (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"))
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_repeat_words", F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long"))
            .drop("_words", "_lines", "_runs", "_placed"))


def feature(name: str) -> Column:
    """A statistic that rules may use, from the columns of ``with_statistics``."""
    share = {"word_length": ("word_chars", "n_words"), "symbol_share": ("n_symbols", "n_words"),
             "dup_line_share": ("n_dup_lines", "n_lines"), "repeat_share": ("n_repeat_words", "n_words")}
    if name not in share:
        return F.col(name).cast("double")
    part, whole = share[name]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")


def holds(conditions: list[Condition]) -> Column:
    """Whether all conditions hold."""
    out = F.lit(True)
    for c in conditions:
        out = out & (feature(c.feature) > c.threshold if c.above else feature(c.feature) <= c.threshold)
    return out


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """Rules for bad documents from ``labelled`` (the statistics, bad boolean), in order.

    ``labelled`` is read for every condition; store it first. Without bad or
    without good documents there are no rules.
    """
    fold = F.pmod(F.xxhash64(*labelled.columns), F.lit(3)) == 0
    rows = labelled.where("bad is not null").withColumn("_prune", fold)
    rules: list[list[Condition]] = []

    def counts(at: DataFrame, conjunctions: list[list[Condition]]) -> list[tuple[int, int]]:
        """Bad and good documents that each conjunction covers."""
        sums = at.agg(*[F.count_if(holds(c) & bad) for c in conjunctions for bad in (F.col("bad"), ~F.col("bad"))]).first()
        return list(zip(sums[::2], sums[1::2], strict=True))

    while True:
        left = rows.where(~covered_by(rules))
        growing = left.where("not _prune")
        (bad, good), = counts(growing, [[]])
        choices = thresholds(growing) if bad and good else []
        rule: list[Condition] = []
        while bad and good:
            found = counts(growing.where(holds(rule)), [[c] for c in choices])
            gains = [p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good))) if p else 0 for p, n in found]
            best = max(range(len(choices)), key=gains.__getitem__)
            if gains[best] <= 0:
                break
            rule.append(choices[best])
            bad, good = found[best]
        if not rule:
            return rules
        shorter = [rule[:i] for i in range(1, len(rule) + 1)]
        checked = counts(left.where("_prune"), shorter)
        best = max(range(len(shorter)), key=lambda i: (checked[i][0] - checked[i][1]) / max(sum(checked[i]), 1))
        # Two deviations of what chance would give: noise in the labels makes no rules.
        right, wrong = checked[best]
        if right - wrong <= 2 * math.sqrt(right + wrong):
            return rules
        rules.append(shorter[best])


def thresholds(rows: DataFrame) -> list[Condition]:
    """Conditions at quantiles of each statistic, among bad and among good documents."""
    steps = [i / THRESHOLDS for i in range(THRESHOLDS + 1)]
    cuts = rows.agg(*[F.percentile_approx(F.when(F.col("bad") == bad, feature(f)), steps, 10_000) for f in FEATURES for bad in (True, False)]).first()
    return [Condition(f, above, t) for i, f in enumerate(FEATURES) for t in sorted({*cuts[2 * i], *cuts[2 * i + 1]}) for above in (True, False)]


def covered_by(rules: list[list[Condition]]) -> Column:
    return verdict(rules) > 0


def verdict(rules: list[list[Condition]]) -> Column:
    """The number (from 1) of the first rule that a document falls under, or 0."""
    out = F.when(F.lit(False), 0)
    for i, rule in enumerate(rules):
        out = out.when(holds(rule), i + 1)
    return out.otherwise(0)
