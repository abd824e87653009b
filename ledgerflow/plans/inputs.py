"""Shared first steps of the jobs: messages, sentences, words and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.text import SPACE, explode_words
from ledgerflow.operators.aggregate import word_count
from ledgerflow.operators.messages import sentence_messages, tick_messages
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.text_folder import file_words, files_to_read, parts_by_size


def ticks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tick_stream")


def messages(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct ``msg_id`` of the counter deliveries."""
    return tick_messages(ticks(spark, base))


def channels(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stream_channels")


def feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sentence_feed")


def sentences(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct ``sentence_id`` of the sentence feed."""
    return sentence_messages(feed(spark, base))


def sentence_words(spark: SparkSession, base: str,
                   keep: tuple[str, ...] = ("sentence_id",)) -> DataFrame:
    """One row per space-separated word of each distinct sentence."""
    return explode_words(sentences(spark, base).select(*keep, "sentence"), "sentence", SPACE,
                         keep=list(keep))


def sentence_counts(spark: SparkSession, base: str) -> DataFrame:
    """word, cnt over the sentence feed (each sentence id once)."""
    return word_count(sentence_words(spark, base))


def requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "word_requests")


def read_files(spark: SparkSession, base: str) -> DataFrame:
    """The file writes the folder reader takes (each readable path once)."""
    return files_to_read(read_table(spark, base, "text_drops"))


def words_of_files(spark: SparkSession, base: str,
                   keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per tab-separated word of every read file.

    The files are spread over tasks by size, so that counting their words takes
    no more memory in a task when there are more files.
    """
    drops = read_table(spark, base, "text_drops")
    return file_words(files_to_read(drops, parts_by_size(drops)), keep)


def txn_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "txn_log")
