"""The operators of this package applied to the standard tables of a corpus folder.

Each job is a function of ``(spark, table_dir)``; the folder holds
``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet``
(doc_id, quality, toxic), ``pages.parquet`` (page_id, url, html) and
``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    byte_network, clustering, language, language_model, mixing, near_duplicates, packing, quality_rules, shards, source_divergence,
    toxicity, urls,
)
from ledgerflow.llm.tables import read_texts, stored
from ledgerflow.session import new_work_dir


def documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_texts(spark, f"{table_dir}/documents.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id; never if the id is null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = documents(spark, table_dir)
    model = language.learn(docs.where(~held_out(4, 2)))
    return (docs.select("doc_id", held_out(4, 2).alias("held_out"), language.identifier(model)("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def balanced_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, each with its place in the shard."""
    rows = shards.shard_documents(documents(spark, table_dir), 40, new_work_dir(spark, "shard-map"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def weighted_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    docs = documents(spark, table_dir)
    rows = stored(mixing.with_sizes(docs.select("doc_id", "source", "text")).drop("text"))
    mix = mixing.mix_sources(rows, mixing.cyclic_weights(docs))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "in_shards")


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """How likely every document is toxic; a fifth of them is held out from learning."""
    docs = documents(spark, table_dir)
    labels = spark.read.parquet(f"{table_dir}/labels.parquet")
    score = toxicity.scorer(toxicity.fit(*toxicity.by_id(docs.where(~held_out(5, 0)), labels.where(~held_out(5, 0)))))
    return (docs.select("doc_id", held_out(5, 0).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def packed_sequences(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where each piece of every document's tokens lies in packed sequences, with a checksum of its ids."""
    # Every text has a piece; the plain explode would tokenize twice, first to leave out texts without any.
    pieces = (docs.select("doc_id", packing.token_pieces(tokenizer_file)("text").alias("pieces"))
              .select("doc_id", F.posexplode_outer("pieces").alias("piece", "at"))
              .select("doc_id", "piece", "at.start", "at.length", F.crc32("at.ids").alias("ids_crc32")))
    return packing.pack(stored(pieces), ["doc_id", "piece", "ids_crc32"])


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents as tokens in sequences of at most 1024; the tokenizer lies in $TOKENIZER_DIR."""
    return packed_sequences(documents(spark, table_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def judged_urls(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether to fetch every page's URL: by the rules, else by trees learned from what they decide."""
    rules = [urls.Rule("com", "/", True), urls.Rule("example.com", "/en/", False), urls.Rule("www.example.com", "/en/", True),
             urls.Rule("net", "/es/", False), urls.Rule("net", "/fr/", False)]
    pages = spark.read.parquet(f"{table_dir}/pages.parquet").select("page_id", "url")
    return urls.judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Statistics of every document and whether it is kept: by fixed minimum rules, then by learned ones."""
    docs = stored(quality_rules.with_statistics(documents(spark, table_dir).select("doc_id", "text")).drop("text"))
    labels = (spark.read.parquet(f"{table_dir}/labels.parquet").where("doc_id is not null")
              .groupBy("doc_id").agg((F.min("quality") == 0).alias("bad")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rules = quality_rules.learn_rules(stored(docs.join(labels, "doc_id").where(~failed)))
    return (docs.withColumn("base_failed", failed).withColumn("failed_rule", quality_rules.verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("failed_rule") == 0))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule"))


def near_duplicate_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.document_classes(documents(spark, table_dir))


def language_model_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """The log10 probability of every document under a unigram and a mixing model; a tenth is held out from learning."""
    docs = documents(spark, table_dir)
    rows = docs.select("doc_id", held_out(10, 0).alias("held_out"), "text")
    return language_model.score_texts(rows, docs.where(~held_out(10, 0)).select("text"))


def vector_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every vector's cluster of 16, with squared distances in 64ths and a checksum of the centroid.

    The first centroids are vectors chosen by a hash of their id; three rounds
    follow. Vectors without exactly 64 finite components are left out.
    """
    vectors = (spark.read.parquet(f"{table_dir}/embeddings.parquet")
               .select(F.col("vec_id").cast("bigint").alias("id"), clustering.whole_numbers(F.col("embedding"), 64, 64).alias("vector"))
               .where("vector is not null"))
    place = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    starts = [r["vector"] for r in vectors.orderBy(place.asc_nulls_last(), "vector").limit(16).collect()]
    if not starts:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    found, centroids = clustering.cluster(vectors, starts, 3)
    found = stored(found)
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    clusters = spark.createDataFrame(
        [(k, v, sum(inertia.values()), sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for k, v in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def source_differences(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return source_divergence.divergence(documents(spark, table_dir))


def document_quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """How likely every document is of good quality, read byte by byte; a quarter is held out from learning."""
    docs = documents(spark, table_dir)
    labels = spark.read.parquet(f"{table_dir}/labels.parquet").where(~held_out(4, 2)).select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    score = byte_network.scorer(byte_network.fit(docs.select(F.col("doc_id").alias("id"), "text"), labels))
    return (docs.select("doc_id", held_out(4, 2).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
