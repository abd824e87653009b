"""Reading text files from a watched folder tree, each file once.

Two forms are offered.

* **A file-write log** (one row per write: ``file_id, path, modified_at,
  body``), as a folder watcher or an object-store notification feed records
  it. The selection rules are applied declaratively: only names ending in
  ``.txt`` whose last part does not start with ``_`` or ``.``, and each path
  only at its first write.
* **A real folder**, read with Spark's text source (``recursiveFileLookup``,
  ``pathGlobFilter``), in batch or as a stream whose checkpoint remembers the
  files already read, so that no file is read twice, also across restarts.
  Spark itself skips names starting with ``_`` or ``.``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import TAB, explode_lines, explode_words
from ledgerflow.sources.tables import ANY_AGE

TEXT_SUFFIX = ".txt"
TEXT_GLOB = "*.txt"
#: About how many bytes of file bodies a task splits into words, which can take twenty times the memory.
TASK_BYTES = 8 << 20


def file_name(path: Column | str) -> Column:
    """Last part of a slash-separated path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), -1)


def skip_reason(path: Column | str = "path") -> Column:
    """Why a path is never read: ``not_txt`` or ``hidden``; null when readable."""
    p = F.col(path) if isinstance(path, str) else path
    name = file_name(p)
    return (F.when(~p.endswith(TEXT_SUFFIX), "not_txt")
            .when(name.startswith("_") | name.startswith("."), "hidden"))


def _first_write_rank(drops: DataFrame) -> DataFrame:
    w = Window.partitionBy("path").orderBy("modified_at", "file_id")
    return drops.withColumn("_lf_nth", F.row_number().over(w))


def skipped_writes(drops: DataFrame) -> DataFrame:
    """Every write the reader does not take: file_id, path, reason
    (``not_txt``, ``hidden`` or ``reused_path``, the first that applies)."""
    keyed = drops.select("file_id", "path", "modified_at")
    ranked = _first_write_rank(keyed)
    reason = F.coalesce(skip_reason("path"),
                        F.when(F.col("_lf_nth") > 1, F.lit("reused_path")))
    return ranked.select("file_id", "path", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def parts_by_size(drops: DataFrame) -> int:
    """In how many parts the logged files have about ``TASK_BYTES`` each, by their ``size_bytes``."""
    total = drops.agg(F.sum("size_bytes")).first()[0] or 0
    return max(total, 0) // TASK_BYTES + 1


def files_to_read(drops: DataFrame, parts: int | None = None) -> DataFrame:
    """Writes the reader takes: readable names, each path at its first write
    (earliest ``modified_at``, then lowest ``file_id``). With ``parts``, they
    are dealt into so many partitions by ``file_id``.

    The choice is made on the narrow columns (a window per path, whose groups
    hold one or two writes); the bodies are then fetched with a semi-join on
    ``file_id``, so file contents go through one shuffle at most.
    """
    readable = drops.select("file_id", "path", "modified_at").where(skip_reason("path").isNull())
    firsts = _first_write_rank(readable).where(F.col("_lf_nth") == 1).select("file_id")
    if parts:
        # Both sides are dealt alike and joined as they lie, so that the bodies move only once.
        firsts = firsts.repartition(parts, "file_id").distinct().hint("shuffle_hash")
        return drops.repartition(parts, "file_id").join(firsts, on="file_id")
    return drops.join(firsts, on="file_id", how="left_semi")


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line: file_id, path, line_no (0-based), line."""
    return explode_lines(files.select("file_id", "path", "body"), "body",
                         keep=["file_id", "path"])


def file_words(files: DataFrame, keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per tab-separated word: ``keep`` columns, line_no, pos, word."""
    lines = explode_lines(files.select(*keep, "body"), "body", keep=list(keep))
    return explode_words(lines, "line", TAB, keep=[*keep, "line_no"])


def read_text_folder(spark: SparkSession, root: str) -> DataFrame:
    """Batch read of every ``*.txt`` under ``root``: one row per file with its
    full ``path`` (URI), ``modified_at`` and ``body``."""
    return (spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", TEXT_GLOB).text(root, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_modification_time").alias("modified_at"),
                    F.col("value").alias("body")))


def stream_text_folder(spark: SparkSession, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of new ``*.txt`` files under ``root``, one row per file.

    The query's checkpoint records every file read, so a file is read once,
    also across restarts; a path written again later is not read again.
    """
    reader = (spark.readStream.option("recursiveFileLookup", "true")
              .option("pathGlobFilter", TEXT_GLOB).option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.text(root, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_modification_time").alias("modified_at"),
                    F.col("value").alias("body")))
