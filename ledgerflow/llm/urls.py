"""Judging URLs by rules for sites, and by a learned model where no rule fits.

The model is a set of gradient-boosted trees over features of the URL's
characters. It learns from labelled URLs, such as those the rules decide.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored

#: URLs the trees are fitted on at most, chosen by a hash.
MOST_EXAMPLES = 20_000
TREES, DEPTH = 12, 3
FEATURES = ("_length", "_depth", "_digit_share", "_entropy", "_n_parameters", "_n_labels", "_n_hyphens", "_suffix_rate", "_site_rate")


class Rule(NamedTuple):
    """Decides URLs of a host and its subdomains whose path begins with ``path``."""
    host: str
    path: str
    allow: bool


def with_parts(pages: DataFrame) -> DataFrame:
    """Adds host (A-Z lower-cased) and path of ``url``; both are empty for a null url or one without ``://``."""
    def part(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract("url", pattern, 1), F.lit(""))

    host = F.translate(part(r"(?s)^.*?://([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumn("host", host).withColumn("path", part(r"(?s)^.*?://[^/?#]*([^?#]*)"))


def matching_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits host and path, as (name, allow); null if none does."""
    out = F.when(F.lit(False), F.struct(F.lit("").alias("name"), F.lit(True).alias("allow")))
    for r in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))
        out = out.when(fits, F.struct(F.lit(r.host + r.path).alias("name"), F.lit(r.allow).alias("allow")))
    return out


def suffix(labels: int) -> Column:
    return F.substring_index("host", ".", -labels)


class UrlModel(NamedTuple):
    """``trees`` is None if all examples were of one kind; ``rates`` has the share of blocked URLs by suffix and by site."""
    trees: PipelineModel | None
    rates: list[DataFrame]
    usual: float


def with_features(pages: DataFrame, rates: list[DataFrame], usual: float) -> DataFrame:
    """Adds the model's features; suffixes and sites without examples get the ``usual`` share of blocked URLs."""
    for labels, (name, known) in enumerate(zip(("_suffix_rate", "_site_rate"), rates, strict=True), 1):
        pages = (pages.withColumn("_name", suffix(labels)).join(known.select("_name", F.col("rate").alias(name)), "_name", "left")
                 .withColumn(name, F.coalesce(name, F.lit(usual))).drop("_name"))
    url = F.coalesce("url", F.lit(""))
    n = F.char_length(url)

    def count(chars: str) -> Column:
        return n - F.char_length(F.translate(url, chars, ""))

    letters = F.filter(F.split(url, ""), lambda c: c != "")
    shares = F.transform(F.array_distinct(letters), lambda c: (n - F.char_length(F.replace(url, c))) / n)
    return pages.withColumns({
        "_length": n.cast("double"), "_depth": count("/").cast("double"),
        "_digit_share": count(string.digits) / F.greatest(n, F.lit(1)),
        "_entropy": F.aggregate(shares, F.lit(0.0), lambda sum_, p: sum_ - p * F.log2(p)),
        "_n_parameters": count("=").cast("double"),
        "_n_labels": F.size(F.split("host", r"\.")).cast("double"),
        "_n_hyphens": count("-").cast("double")})


def fit(examples: DataFrame) -> UrlModel:
    """Learns from ``examples`` (url, host, path, block 0 or 1).

    Without examples of both kinds there are no trees, only the share of blocked ones.
    """
    examples = examples.select("url", "host", "path", F.col("block").cast("double").alias("block"))
    n, usual = examples.agg(F.count("*"), F.avg("block")).first()
    if not usual or usual == 1:
        return UrlModel(None, [], usual or 0.0)
    rates = [stored(examples.groupBy(suffix(labels).alias("_name"))
                    .agg(((F.sum("block") + 10 * usual) / (F.count("*") + 10)).alias("rate"))) for labels in (1, 2)]
    chance = F.pmod(F.xxhash64("url"), F.lit(1 << 30)) / (1 << 30)
    sample = with_features(examples.where(chance * n < MOST_EXAMPLES), rates, usual)
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    trees = GBTClassifier(labelCol="block", featuresCol="_features", predictionCol="_block",
                          maxIter=TREES, maxDepth=DEPTH, seed=1).setRawPredictionCol("_raw").setProbabilityCol("_chances")
    return UrlModel(PipelineModel([vector, trees.fit(vector.transform(sample))]), rates, usual)


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds host, path, rule and verdict (allow or block) to ``pages`` (url).

    The longest fitting rule decides. Other URLs get the verdict of trees
    learned from those that rules decide, or the more usual one without such.
    """
    pages = with_parts(pages).withColumn("_rule", matching_rule(rules))
    decided = pages.where("_rule is not null").withColumn("block", (~F.col("_rule.allow")).cast("int"))
    model = fit(decided)
    if model.trees:
        pages = model.trees.transform(with_features(pages, model.rates, model.usual)).drop(*FEATURES, "_features", "_raw", "_chances")
    else:
        pages = pages.withColumn("_block", F.lit(float(model.usual > 0.5)))
    allow = F.coalesce("_rule.allow", F.col("_block") == 0)
    return (pages.withColumn("rule", F.col("_rule.name")).withColumn("verdict", F.when(allow, "allow").otherwise("block"))
            .drop("_rule", "_block"))
