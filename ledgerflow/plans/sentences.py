"""Jobs over the sentence feed: tokens, word counts and sentence batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.scalar import count_entry
from ledgerflow.functions.text import SPACE, explode_words
from ledgerflow.operators.aggregate import word_count
from ledgerflow.plans import inputs
from ledgerflow.plans.sql_text import SENTENCES_CTE
from ledgerflow.session import shuffle_partitions
from ledgerflow.sources.batching import cyclic_batches, fixed_size_batches

BATCH_SIZE = 3
PASSES = 3


def sentence_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every word of the sentence feed (each sentence id once)."""
    return inputs.sentence_counts(spark, base)


SENTENCE_WORD_COUNT_SQL = "WITH " + SENTENCES_CTE + """
SELECT word, count(*)::BIGINT AS cnt FROM sw GROUP BY word
"""


def sentence_space_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every sentence split into space-separated words with positions."""
    return inputs.sentence_words(spark, base).select("sentence_id", "pos", "word")


SENTENCE_SPACE_TOKENS_SQL = "WITH " + SENTENCES_CTE + """
SELECT sentence_id, pos::BIGINT AS pos, word FROM sw
"""


def sentence_delivery_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per sentence id with its number of deliveries."""
    return inputs.sentences(spark, base).select(
        "sentence_id", "spout_id", "seq", "sentence", "emitted_at", "deliveries")


SENTENCE_DELIVERY_DEDUP_SQL = "WITH " + SENTENCES_CTE + """
SELECT sentence_id, spout_id, seq, sentence, emitted_at, deliveries::BIGINT AS deliveries FROM s
"""


def batched_sentences(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sentences with ``batch_id``: consecutive batches of three per source."""
    sents = inputs.sentences(spark, base).select("spout_id", "sentence_id", "seq", "sentence")
    return fixed_size_batches(sents, ["seq"], ["spout_id"], BATCH_SIZE, materialize=True)


def sentence_fixed_batches(spark: SparkSession, base: str) -> DataFrame:
    """Each source's sentences cut into consecutive batches of at most three."""
    return batched_sentences(spark, base).select("spout_id", "sentence_id", "batch_id")


SENTENCE_FIXED_BATCHES_SQL = "WITH " + SENTENCES_CTE + """
SELECT spout_id, sentence_id,
       ((row_number() OVER (PARTITION BY spout_id ORDER BY seq) - 1) // 3)::BIGINT AS batch_id
FROM s
"""


def sentence_cyclic_batches(spark: SparkSession, base: str) -> DataFrame:
    """Three full replays of each source's sentences in batches of three."""
    sents = inputs.sentences(spark, base).select("spout_id", "sentence_id", "seq")
    cyc = cyclic_batches(sents, ["seq"], ["spout_id"], BATCH_SIZE, PASSES, materialize=True)
    return cyc.select("spout_id", "cycle_no", "batch_id", "sentence_id")


SENTENCE_CYCLIC_BATCHES_SQL = "WITH " + SENTENCES_CTE + """,
r AS (SELECT spout_id, sentence_id, row_number() OVER (PARTITION BY spout_id ORDER BY seq) - 1 AS i,
             count(*) OVER (PARTITION BY spout_id) AS n FROM s)
SELECT spout_id, c.range AS cycle_no,
       (c.range * ((n + 2) // 3) + i // 3)::BIGINT AS batch_id, sentence_id
FROM r, range(3) c
"""


def batch_words(spark: SparkSession, base: str, whole_batches: bool = False) -> DataFrame:
    """Words of the batched sentences: spout_id, batch_id, sentence_id, pos, word.

    With ``whole_batches`` all words of a batch are in one task. The sentences
    are moved there before they are split, as their words take more room. The
    number of tasks is set, because merging small ones by the size of their
    sentences would give a task too many words.
    """
    batched = batched_sentences(spark, base)
    if whole_batches:
        batched = batched.repartition(shuffle_partitions(spark), "spout_id", "batch_id")
    return explode_words(batched, "sentence", SPACE, keep=["spout_id", "batch_id", "sentence_id"])


def sentence_batch_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word counts within each batch of three sentences of each source."""
    return word_count(batch_words(spark, base), keys=["spout_id", "batch_id"]) \
        .select("spout_id", "batch_id", "word", "cnt")


SENTENCE_BATCH_WORD_COUNTS_SQL = "WITH " + SENTENCES_CTE + """,
b AS (SELECT sentence_id,
             (row_number() OVER (PARTITION BY spout_id ORDER BY seq) - 1) // 3 AS batch_id FROM s)
SELECT spout_id, batch_id::BIGINT AS batch_id, word, count(*)::BIGINT AS cnt
FROM sw JOIN b USING (sentence_id) GROUP BY 1, 2, 3
"""


def count_entry_strings(spark: SparkSession, base: str) -> DataFrame:
    """Sentence-feed word counts rendered as ``word=count`` entries."""
    return inputs.sentence_counts(spark, base).select(count_entry("word", "cnt").alias("entry"))


COUNT_ENTRY_STRINGS_SQL = "WITH " + SENTENCES_CTE + """
SELECT word || '=' || count(*)::VARCHAR AS entry FROM sw GROUP BY word
"""


USER_TOKEN_FUNCTION_SQL = "WITH " + SENTENCES_CTE + """
SELECT sentence_id, spout_id, pos::BIGINT AS pos, word FROM sw
"""

USER_BATCH_WORD_MAPS_SQL = "WITH " + SENTENCES_CTE + """,
b AS (SELECT sentence_id,
             (row_number() OVER (PARTITION BY spout_id ORDER BY seq) - 1) // 3 AS batch_id FROM s),
c AS (SELECT spout_id, batch_id::BIGINT AS batch_id, word, count(*)::BIGINT AS cnt
      FROM sw JOIN b USING (sentence_id) GROUP BY 1, 2, 3)
SELECT spout_id, batch_id, word, MAP([word], [cnt]) AS counts FROM c
"""


def word_surges(spark: SparkSession, base: str) -> DataFrame:
    """Hours in which a word occurs at least ten times and three times as often as in the average hour before.

    Words are counted by hour first, so the sums of earlier hours run over one
    row per word and hour that has it; hours without any only count in the average.
    """
    hour = F.date_trunc("hour", "emitted_at")
    words = inputs.sentence_words(spark, base, keep=("sentence_id", "emitted_at"))
    hourly = words.groupBy(hour.alias("hour_start"), "word").agg(F.count(F.lit(1)).alias("cnt"))
    earlier = Window.partitionBy("word").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    start = inputs.feed(spark, base).agg(F.min(hour).alias("feed_start"))
    hours = ((F.unix_seconds("hour_start") - F.unix_seconds("feed_start")) / 3600).cast("bigint")
    return (hourly.withColumn("before", F.coalesce(F.sum("cnt").over(earlier), F.lit(0))).where("cnt >= 10")
            .crossJoin(F.broadcast(start)).where((hours >= 1) & (F.col("cnt") * hours >= 3 * F.col("before")))
            .select("hour_start", "word", "cnt", "before"))


WORD_SURGES_SQL = "WITH " + SENTENCES_CTE + """,
h AS (SELECT date_trunc('hour', emitted_at) AS hour_start, word, count(*) AS cnt FROM sw GROUP BY ALL),
b AS (SELECT *, coalesce(sum(cnt) OVER (PARTITION BY word ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             date_diff('hour', (SELECT min(date_trunc('hour', emitted_at)) FROM s), hour_start) AS h FROM h)
SELECT hour_start, word, cnt::BIGINT AS cnt, before::BIGINT AS before FROM b WHERE h >= 1 AND cnt >= 10 AND cnt * h >= 3 * before
"""
