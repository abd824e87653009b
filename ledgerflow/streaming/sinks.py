"""Sinks with exactly-once effect for micro-batch jobs.

* ``append_sink``: Spark's parquet file sink; its metadata log makes each
  micro-batch's files appear once, also after a restart.
* ``SnapshotPublisher``: writes the whole state after every micro-batch as a
  numbered version ``version=N``. A version counts only once its ``_SUCCESS``
  marker exists, so readers never see a partial one. A replayed batch leaves a
  complete version in place.
* ``KeyedLedger``: an upsert table to which every micro-batch adds a folder.
  Entries of a key written by a later micro-batch replace earlier ones; a
  replayed micro-batch overwrites its own folder, so nothing is ever entered
  twice. Old folders are merged, so their number stays small on long runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ledgerflow.streaming import fs

SUCCESS = "_SUCCESS"


def append_sink(df: DataFrame, path: str | None, checkpoint: str,
                fmt: str = "parquet") -> DataStreamWriter:
    """Append rows to a table as they arrive (``fmt="console"`` prints them
    instead, for watching a job; then ``path`` is not used)."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint))
    return writer.option("path", path) if path and fmt != "console" else writer


def consume(df: DataFrame) -> None:
    """Runs a micro-batch's plan without writing anything.

    A ``foreachBatch`` call must always consume its batch, or the stateful
    operators upstream of it fail their commit check.
    """
    df.write.format("noop").mode("overwrite").save()


class SnapshotPublisher:
    """Publishes complete numbered versions of a table under ``root``."""

    def __init__(self, root: str, keep: int = 3):
        self.root = root.rstrip("/")
        self.keep = keep
        self._written: list[int] = []

    def version_path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def complete_versions(self, spark: SparkSession) -> list[int]:
        out = []
        for name in fs.list_children(spark, self.root):
            if name.startswith("version="):
                v = int(name.split("=", 1)[1])
                if fs.exists(spark, f"{self.version_path(v)}/{SUCCESS}"):
                    out.append(v)
        return sorted(out)

    def latest(self, spark: SparkSession, before: int | None = None) -> int | None:
        versions = [v for v in self.complete_versions(spark) if before is None or v < before]
        return versions[-1] if versions else None

    def read_latest(self, spark: SparkSession, schema: str, before: int | None = None) -> DataFrame:
        """The newest complete version (older than ``before`` if given), or an
        empty table of ``schema`` before the first one exists."""
        v = self.latest(spark, before)
        if v is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.version_path(v))

    def publish(self, df: DataFrame, version: int) -> None:
        spark = df.sparkSession
        if fs.exists(spark, f"{self.version_path(version)}/{SUCCESS}"):
            consume(df)
            return
        df.write.mode("overwrite").parquet(self.version_path(version))
        self._written.append(version)
        self._prune(spark)

    def _prune(self, spark: SparkSession) -> None:
        # Only versions this publisher wrote are removed, newest kept.
        while len(self._written) > self.keep:
            fs.delete(spark, self.version_path(self._written.pop(0)))


class KeyedLedger:
    """Upsert table keyed by ``keys``.

    A micro-batch's entries lie in a folder of level 0. When ``fan`` folders of
    a level have come together, the next write first merges them into one of
    the level above, keeping the newest entry of each key. So ``n``
    micro-batches leave about ``fan`` folders for each of ``log(n)`` levels,
    and an entry is rewritten once per level. A merged folder counts once its
    ``_SUCCESS`` marker exists, and then hides the older ones below it. Those
    are deleted at the next merge, so that readers have time to finish; folders
    that an earlier run wrote stay, hidden.
    """

    def __init__(self, root: str, keys: Sequence[str], fan: int = 8):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.fan = fan
        self._written: set[str] = set()
        self._hidden: list[str] = []

    def _path(self, level: int, mb: int) -> str:
        return f"{self.root}/lf_level={level}/lf_mb={mb}"

    def _numbers(self, spark: SparkSession, path: str, name: str) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in fs.list_children(spark, path) if n.startswith(f"{name}="))

    def _folders(self, spark: SparkSession, before: int | None = None) -> list[tuple[int, int]]:
        """Level and last micro-batch of the complete folders that hold the entries, oldest first."""
        found, hidden = [], -1
        for level in reversed(self._numbers(spark, self.root, "lf_level")):
            here = [mb for mb in self._numbers(spark, f"{self.root}/lf_level={level}", "lf_mb")
                    if mb > hidden and (before is None or mb < before)
                    and fs.exists(spark, f"{self._path(level, mb)}/{SUCCESS}")]
            found += [(level, mb) for mb in here]
            hidden = max([hidden, *here])
        return found

    def write(self, df: DataFrame, mb: int, sort_by: Sequence[str] = ()) -> None:
        """Writes micro-batch ``mb``'s entries, replacing an earlier attempt of it.

        With ``sort_by`` each file holds its own range of those columns' hashes in
        order, so that readers filtering on them skip most row groups. File
        sizes follow the data, also where one value has most rows.
        """
        self._merge(df.sparkSession, df.schema, mb, sort_by)
        self._save(df, 0, mb, sort_by)

    def _save(self, df: DataFrame, level: int, mb: int, sort_by: Sequence[str]) -> None:
        if sort_by:
            df = df.hint("rebalance", *[F.col(c) for c in sort_by]).sortWithinPartitions(*sort_by)
        df.write.mode("overwrite").parquet(self._path(level, mb))
        self._written.add(self._path(level, mb))

    def _merge(self, spark: SparkSession, schema: T.StructType, mb: int, sort_by: Sequence[str]) -> None:
        # A micro-batch starts after all earlier ones are committed, so their folders are final.
        folders = self._folders(spark, before=mb)
        full = [level for level in {f[0] for f in folders} if sum(f[0] == level for f in folders) >= self.fan]
        if not full:
            return
        merged = [f for f in folders if f[0] <= max(full)]
        self._save(self._newest(self._read(spark, schema, merged), schema, len(merged)), max(full) + 1, merged[-1][1], sort_by)
        for path in self._hidden:
            fs.delete(spark, path)
        self._hidden = [p for p in (self._path(*f) for f in merged) if p in self._written]
        self._written.difference_update(self._hidden)

    def read_mb(self, spark: SparkSession, schema: str, mb: int) -> DataFrame:
        """The entries micro-batch ``mb`` wrote, read back from their folder.

        Reusing this instead of the micro-batch DataFrame avoids running the
        micro-batch's plan (and its stateful operators) once per action.
        """
        return spark.read.schema(schema).parquet(self._path(0, mb))

    def _read(self, spark: SparkSession, schema: str | T.StructType, folders: list[tuple[int, int]]) -> DataFrame:
        return spark.read.schema(schema).option("basePath", self.root).parquet(*[self._path(*f) for f in folders])

    def _newest(self, entries: DataFrame, schema: T.StructType, n_folders: int) -> DataFrame:
        """The latest entry of every key; in one folder, each key has only one."""
        if n_folders == 1:
            return entries.select(*schema.names)
        rest = [c for c in schema.names if c not in self.keys]
        latest = entries.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), "lf_mb").alias("_lf_row"))
        return latest.select(*[F.col(c) if c in self.keys else F.col(f"_lf_row.{c}").alias(c) for c in schema.names])

    def current(self, spark: SparkSession, schema: str, before: int | None = None,
                where: Column | None = None) -> DataFrame:
        """Latest entry of every key (from micro-batches before ``before``), among
        the entries matching ``where``; a key's entries must all match or none,
        and a filter on the columns that the folders are sorted by reads less."""
        folders = self._folders(spark, before)
        if not folders:
            return spark.createDataFrame([], schema)
        entries = self._read(spark, schema, folders)
        return self._newest(entries if where is None else entries.where(where), T.StructType.fromDDL(schema), len(folders))
