"""Jobs over text files arriving in a watched folder tree.

The folder is described by its file-write log (one row per write with path,
time and body). The reader takes names ending in ``.txt`` whose last part
does not start with ``_`` or ``.``, each path once at its first write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.aggregate import merge_count_maps, word_count, word_count_maps
from ledgerflow.operators.running import running_count
from ledgerflow.plans import inputs
from ledgerflow.plans.sql_text import FILES_CTE, SENTENCES_CTE
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.text_folder import file_lines as lines_of
from ledgerflow.sources.text_folder import skipped_writes

HOT_WORD = "the"


def file_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line of every read file, numbered within its file."""
    return lines_of(inputs.read_files(spark, base)).select("file_id", "path", "line_no", "line")


FILE_LINES_SQL = "WITH " + FILES_CTE + """
SELECT file_id, path, line_no::BIGINT AS line_no, line FROM fl
"""


def files_read_once_table(spark: SparkSession, base: str) -> DataFrame:
    """The writes a consume-once reader takes: file_id, path, modified_at."""
    return inputs.read_files(spark, base).select("file_id", "path", "modified_at")


FILES_READ_ONCE_SQL = "WITH " + FILES_CTE + """
SELECT file_id, path, modified_at FROM rf
"""


def file_skip_report(spark: SparkSession, base: str) -> DataFrame:
    """Every write the reader does not take, with the first reason that applies."""
    return skipped_writes(read_table(spark, base, "text_drops"))


FILE_SKIP_REPORT_SQL = """
SELECT file_id, path, reason FROM (
  SELECT file_id, path,
         CASE WHEN path NOT LIKE '%.txt' THEN 'not_txt'
              WHEN regexp_matches(path, '(^|/)[_.][^/]*$') THEN 'hidden'
              WHEN row_number() OVER (PARTITION BY path ORDER BY modified_at, file_id) > 1
                THEN 'reused_path' END AS reason
  FROM text_drops) WHERE reason IS NOT NULL
"""


def file_tab_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every line of the read files split into tab-separated words."""
    return inputs.words_of_files(spark, base).select("file_id", "line_no", "pos", "word")


FILE_TAB_TOKENS_SQL = "WITH " + FILES_CTE + """
SELECT file_id, line_no::BIGINT AS line_no, pos::BIGINT AS pos, word FROM fw
"""


def file_word_occurrence_running(spark: SparkSession, base: str) -> DataFrame:
    """For each word occurrence, the word's count so far in arrival order.

    The order is (modified_at, file_id, line_no, pos). The count is the
    skew-safe running count, so a hot word such as ``the`` is split over many
    tasks by arrival time.
    """
    words = inputs.words_of_files(spark, base, keep=("file_id", "modified_at"))
    counted = running_count(words, ["modified_at", "file_id", "line_no", "pos"], ["word"],
                            out="cnt", bucket_on="modified_at", materialize=True)
    return counted.select("file_id", "line_no", "pos", "word", "cnt")


FILE_WORD_OCCURRENCE_RUNNING_SQL = "WITH " + FILES_CTE + """
SELECT file_id, line_no::BIGINT AS line_no, pos::BIGINT AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY modified_at, file_id, line_no, pos)::BIGINT AS cnt
FROM fw
"""


def file_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word counts per read file."""
    return word_count(inputs.words_of_files(spark, base), keys=["file_id"]) \
        .select("file_id", "word", "cnt")


FILE_WORD_COUNTS_SQL = "WITH " + FILES_CTE + """
SELECT file_id, word, count(*)::BIGINT AS cnt FROM fw GROUP BY 1, 2
"""


def file_hot_word_counts(spark: SparkSession, base: str, hot: str = HOT_WORD) -> DataFrame:
    """For every read file (empty ones too), how often ``hot`` occurs in it.

    The per-file count is a filtered count over the file's words, the same as
    reading the word's entry from a per-file count map with a default of 0.
    """
    files = inputs.read_files(spark, base).select("file_id")
    words = inputs.words_of_files(spark, base)
    hits = words.where(F.col("word") == F.lit(hot)).groupBy("file_id") \
        .agg(F.count(F.lit(1)).alias("_lf_n"))
    return files.join(hits, "file_id", "left") \
        .select("file_id", F.coalesce("_lf_n", F.lit(0)).cast("bigint").alias("cnt"))


FILE_HOT_WORD_COUNTS_SQL = "WITH " + FILES_CTE + """
SELECT rf.file_id, count(fw.word)::BIGINT AS cnt
FROM rf LEFT JOIN fw ON rf.file_id = fw.file_id AND fw.word = 'the' GROUP BY rf.file_id
"""


def folder_word_count_table(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every tab-separated word over all read files."""
    return word_count(inputs.words_of_files(spark, base))


FOLDER_WORD_COUNT_SQL = "WITH " + FILES_CTE + """
SELECT word, count(*)::BIGINT AS cnt FROM fw GROUP BY word
"""


def poll_minute(ts: str) -> F.Column:
    """Start of the UTC minute holding ``ts``, independent of the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / F.lit(60_000_000))
                              * F.lit(60_000_000))


def folder_word_count_per_poll(spark: SparkSession, base: str) -> DataFrame:
    """Per poll (files of one UTC minute): word counts as one-entry count maps,
    merged into running totals after each poll."""
    words = inputs.words_of_files(spark, base, keep=("file_id", "modified_at")) \
        .withColumn("poll_start", poll_minute("modified_at"))
    maps = word_count_maps(words, ["poll_start"])
    per_poll = merge_count_maps(maps, "counts", keys=["poll_start"], out="poll_cnt")
    # After the per-poll merge a word has one row per poll it occurs in, at
    # most one per minute of the covered time span, however large the files;
    # a window per word is therefore bounded and needs no bucketing.
    so_far = Window.partitionBy("word").orderBy("poll_start") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_poll.select("poll_start", "word", "poll_cnt",
                           F.sum("poll_cnt").over(so_far).cast("bigint").alias("total"))


FOLDER_WORD_COUNT_PER_POLL_SQL = "WITH " + FILES_CTE + """,
p AS (SELECT time_bucket(INTERVAL 1 MINUTE, modified_at) AS poll_start, word, count(*) AS poll_cnt
      FROM fw GROUP BY 1, 2)
SELECT poll_start, word, poll_cnt::BIGINT AS poll_cnt,
       sum(poll_cnt) OVER (PARTITION BY word ORDER BY poll_start)::BIGINT AS total
FROM p
"""


def merged_words(spark: SparkSession, base: str) -> DataFrame:
    """One word stream from both feeds: feed, item_id, line_no, pos, word."""
    sent = inputs.sentence_words(spark, base).select(
        F.lit("sentence").alias("feed"), F.col("sentence_id").alias("item_id"),
        F.lit(0).cast("bigint").alias("line_no"), "pos", "word")
    files = inputs.words_of_files(spark, base).select(
        F.lit("file").alias("feed"), F.col("file_id").alias("item_id"), "line_no", "pos", "word")
    return sent.unionByName(files)


def merged_word_stream(spark: SparkSession, base: str) -> DataFrame:
    """Words of the sentence feed and of the read files, every occurrence kept."""
    return merged_words(spark, base)


MERGED_WORD_STREAM_SQL = "WITH " + SENTENCES_CTE + "," + FILES_CTE + """
SELECT 'sentence' AS feed, sentence_id AS item_id, 0::BIGINT AS line_no, pos::BIGINT AS pos, word
FROM sw
UNION ALL
SELECT 'file', file_id, line_no::BIGINT, pos::BIGINT, word FROM fw
"""


def merged_word_count(spark: SparkSession, base: str) -> DataFrame:
    """One word count over both feeds, with the sentence share."""
    merged = merged_words(spark, base)
    return merged.groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum((F.col("feed") == "sentence").cast("bigint")).alias("sentence_cnt"))


MERGED_WORD_COUNT_SQL = "WITH " + SENTENCES_CTE + "," + FILES_CTE + """,
m AS (SELECT word, 1 AS s FROM sw UNION ALL SELECT word, 0 FROM fw)
SELECT word, count(*)::BIGINT AS cnt, sum(s)::BIGINT AS sentence_cnt FROM m GROUP BY word
"""
