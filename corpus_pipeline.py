"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, table_dir)`` and returns a
DataFrame; all but the last keep the columns of ``documents``. ``run`` writes
each stage's result as Parquet below the shared checkpoint folder and reads it
again for the next stage, so that a failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import jobs, language, mixing, near_duplicates, toxicity
from ledgerflow.llm.tables import read_texts
from ledgerflow.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents not judged toxic by what the labels teach."""
    return toxicity.without_toxic(docs, read_texts(spark, f"{table_dir}/labels.parquet"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that are text in one of the labelled languages."""
    return language.in_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents left out or repeated until sources have their target weights."""
    return mixing.mixed_documents(docs, mixing.cyclic_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Where each piece of the documents' tokens lies in training sequences."""
    return jobs.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the documents of a corpus folder."""
    docs = read_texts(spark, f"{table_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        out = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, table_dir).write.parquet(out)
        docs = read_texts(spark, out)
    return docs
