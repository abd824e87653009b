"""Jobs that answer calls to named functions against the sentence-feed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.scalar import concat_prefix
from ledgerflow.functions.text import SPACE, explode_words
from ledgerflow.operators.lookup import known_only, request_word_sum, request_words, state_lookup
from ledgerflow.operators.running import running_total
from ledgerflow.plans import inputs
from ledgerflow.plans.sql_text import SENTENCES_CTE, split_sql
from ledgerflow.session import new_work_dir
from ledgerflow.sources.requests import HELLO_FN, WORDS_FN, requests_for

REQUEST_WORDS_CTE = """
rq AS (SELECT request_id, args, requested_at FROM word_requests WHERE fn = 'words'),
rw AS (SELECT request_id, generate_subscripts(l, 1) - 1 AS pos, unnest(l) AS word
       FROM (SELECT *, """ + split_sql("args") + """ AS l FROM rq)),
wc AS (SELECT word, count(*) AS cnt FROM sw GROUP BY word)"""


def word_request_intake(spark: SparkSession, base: str) -> DataFrame:
    """Calls to the ``words`` function (exact name) as rows for the counting service."""
    return requests_for(inputs.requests(spark, base), WORDS_FN) \
        .select("request_id", "args", "requested_at")


WORD_REQUEST_INTAKE_SQL = """
SELECT request_id, args, requested_at FROM word_requests WHERE fn = 'words'
"""


def request_word_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each word position of each ``words`` request with the word's count (null if unseen)."""
    reqs = requests_for(inputs.requests(spark, base), WORDS_FN)
    looked = state_lookup(request_words(reqs), inputs.sentence_counts(spark, base))
    return looked.select("request_id", "pos", "word", "cnt")


REQUEST_WORD_LOOKUP_SQL = "WITH " + SENTENCES_CTE + "," + REQUEST_WORDS_CTE + """
SELECT request_id, pos::BIGINT AS pos, word, cnt::BIGINT AS cnt FROM rw LEFT JOIN wc USING (word)
"""


def request_known_words(spark: SparkSession, base: str) -> DataFrame:
    """The request words that have a count, with that count."""
    return known_only(request_word_lookup(spark, base))


REQUEST_KNOWN_WORDS_SQL = "WITH " + SENTENCES_CTE + "," + REQUEST_WORDS_CTE + """
SELECT request_id, pos::BIGINT AS pos, word, cnt::BIGINT AS cnt FROM rw JOIN wc USING (word)
"""


def answer_word_requests(reqs: DataFrame, counts: DataFrame) -> DataFrame:
    """request_id, total: the summed counts of each request's words."""
    return request_word_sum(reqs, counts)


QUERYABLE_WORD_COUNT_SQL = "WITH " + SENTENCES_CTE + "," + REQUEST_WORDS_CTE + """
SELECT rq.request_id, coalesce(sum(wc.cnt), 0)::BIGINT AS total
FROM rq LEFT JOIN rw USING (request_id) LEFT JOIN wc USING (word) GROUP BY rq.request_id
"""


def hello_answers(reqs: DataFrame) -> DataFrame:
    """request_id, response = ``hello1 `` followed by the argument."""
    return requests_for(reqs, HELLO_FN).select("request_id", concat_prefix("args").alias("response"))


HELLO_RESPONSES_SQL = """
SELECT request_id, 'hello1 ' || args AS response FROM word_requests WHERE fn = 'hello'
"""


def dispatch(reqs: DataFrame, counts: DataFrame) -> DataFrame:
    """Routes every call by function name: ``words`` sums counts, ``hello``
    greets, anything else is rejected. Columns: request_id, status, response."""
    words = answer_word_requests(requests_for(reqs, WORDS_FN), counts) \
        .select("request_id", F.lit("ok").alias("status"),
                F.col("total").cast("string").alias("response"))
    hello = hello_answers(reqs).select("request_id", F.lit("ok").alias("status"), "response")
    known = F.coalesce(F.col("fn").isin(WORDS_FN, HELLO_FN), F.lit(False))
    rejected = reqs.where(~known).select("request_id", F.lit("rejected").alias("status"),
                                         F.lit(None).cast("string").alias("response"))
    return words.unionByName(hello).unionByName(rejected)


def request_dispatch(spark: SparkSession, base: str) -> DataFrame:
    """Answers every call once; rejected calls also go to a dead-letter table."""
    reqs = inputs.requests(spark, base)
    out = new_work_dir(spark, "request_dispatch")
    known = F.coalesce(F.col("fn").isin(WORDS_FN, HELLO_FN), F.lit(False))
    reqs.where(~known).write.mode("overwrite").parquet(f"{out}/dead_letter")
    dispatch(reqs, inputs.sentence_counts(spark, base)) \
        .write.mode("overwrite").parquet(f"{out}/responses")
    return spark.read.parquet(f"{out}/responses").select("request_id", "status", "response")


REQUEST_DISPATCH_SQL = "WITH " + SENTENCES_CTE + "," + REQUEST_WORDS_CTE + """
SELECT rq.request_id, 'ok' AS status, coalesce(sum(wc.cnt), 0)::BIGINT::VARCHAR AS response
FROM rq LEFT JOIN rw USING (request_id) LEFT JOIN wc USING (word) GROUP BY rq.request_id
UNION ALL
SELECT request_id, 'ok', 'hello1 ' || args FROM word_requests WHERE fn = 'hello'
UNION ALL
SELECT request_id, 'rejected', NULL FROM word_requests
WHERE fn IS NULL OR fn NOT IN ('words', 'hello')
"""


def asof_answers(sentence_words: DataFrame, reqs: DataFrame) -> DataFrame:
    """Answers each request from the word counts as they stood at its time.

    Word occurrences (at the sentence's ``emitted_at``) and request words (at
    ``requested_at``) are merged into one time-ordered event stream per word;
    a running count of occurrences, with occurrences ordered before requests
    at equal times, gives every request word its as-of count. The running
    count is the skew-safe one, so the hottest word is split over many tasks.
    """
    occ = sentence_words.select("word", F.col("emitted_at").alias("t"),
                                F.lit(0).alias("kind"), F.lit(1).alias("n"),
                                F.lit(None).cast("bigint").alias("request_id"),
                                F.lit(None).cast("bigint").alias("pos"))
    rw = request_words(reqs).join(reqs.select("request_id", "requested_at"), "request_id")
    asks = rw.select("word", F.col("requested_at").alias("t"), F.lit(1).alias("kind"),
                     F.lit(0).alias("n"), "request_id", "pos")
    events = occ.unionByName(asks)
    counted = running_total(events, "n", ["t", "kind", "request_id", "pos"], ["word"],
                            out="asof", bucket_on="t", materialize=True)
    per_request = (counted.where(F.col("kind") == 1)
                   .groupBy("request_id").agg(F.sum("asof").alias("_lf_total")))
    return (reqs.select("request_id", "requested_at")
            .join(per_request, "request_id", "left")
            .select("request_id", "requested_at",
                    F.coalesce("_lf_total", F.lit(0)).cast("bigint").alias("total")))


def requests_asof_counts(spark: SparkSession, base: str) -> DataFrame:
    """Each ``words`` request answered from counts as of its request time."""
    words = inputs.sentence_words(spark, base, keep=("sentence_id", "emitted_at"))
    reqs = requests_for(inputs.requests(spark, base), WORDS_FN)
    return asof_answers(words, reqs)


REQUESTS_ASOF_COUNTS_SQL = "WITH " + SENTENCES_CTE + "," + REQUEST_WORDS_CTE + """
SELECT rq.request_id, rq.requested_at,
       coalesce((SELECT count(*) FROM rw JOIN sw ON rw.word = sw.word
                 WHERE rw.request_id = rq.request_id AND sw.emitted_at <= rq.requested_at), 0)::BIGINT
         AS total
FROM rq
"""


def daily_answers(sentences: DataFrame, reqs: DataFrame) -> DataFrame:
    """Answers every ``words`` request at the end of each day from its own on: request_id, asked_on, total.

    ``sentences`` has each sentence once. Days on which nothing was emitted or
    requested have no answers. Only changes are joined with the requests: the
    counts that each word gained per day travel as one row, and a running total
    per request adds them up.
    """
    reqs = requests_for(reqs, WORDS_FN)
    emitted, asked = F.to_date("emitted_at").alias("day"), F.to_date("requested_at").alias("day")
    days = sentences.select(emitted).union(reqs.select(asked)).agg(F.collect_set("day").alias("days"))
    gained = (explode_words(sentences.select("sentence", emitted), "sentence", SPACE, keep=["day"])
              .groupBy("word", "day").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("word").agg(F.collect_list(F.struct("day", "n")).alias("gained")))
    words = request_words(reqs).groupBy("request_id", "word").agg(F.count(F.lit(1)).alias("times"))
    changes = (words.join(gained, "word").select("request_id", "times", F.explode("gained").alias("gain"))
               .select("request_id", "gain.day", (F.col("times") * F.col("gain.n")).alias("n"), F.lit(False).alias("round")))
    # One row lists the days; there are as many as the calendar has, however large the feed is.
    rounds = (reqs.select("request_id", F.to_date("requested_at").alias("since")).crossJoin(F.broadcast(days))
              .select("request_id", F.explode(F.filter("days", lambda d: d >= F.col("since"))).alias("day"), F.lit(0), F.lit(True)))
    so_far = Window.partitionBy("request_id").orderBy("day")
    return (changes.union(rounds).groupBy("request_id", "day").agg(F.sum("n").alias("n"), F.max("round").alias("round"))
            .withColumn("total", F.sum("n").over(so_far)).where("round")
            .select("request_id", F.col("day").alias("asked_on"), "total"))


REPEATED_REQUEST_ANSWERS_SQL = "WITH " + SENTENCES_CTE + "," + REQUEST_WORDS_CTE + """,
days AS (SELECT emitted_at::DATE AS day FROM s UNION SELECT requested_at::DATE FROM rq),
gained AS (SELECT word, emitted_at::DATE AS day, count(*) AS n FROM sw GROUP BY ALL)
SELECT rq.request_id, days.day AS asked_on, coalesce(sum(gained.n), 0)::BIGINT AS total
FROM rq JOIN days ON days.day >= rq.requested_at::DATE
LEFT JOIN rw ON rw.request_id = rq.request_id
LEFT JOIN gained ON gained.word = rw.word AND gained.day <= days.day
GROUP BY ALL
"""
