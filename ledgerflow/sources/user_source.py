"""A user-defined streaming source: deliveries of counter messages served in replayable batches.

Written with PySpark's Python data source API. An offset names every parquet
file taken so far with its number of row groups, so a file that lands late is
served whatever batches it has. A micro-batch serves the row groups that its end
has beyond its start, each as one input partition, read in Arrow batches.
Serving depends only on the offsets, so a micro-batch replayed before its commit
is identical; Spark's offset log in the query checkpoint records what was
committed, across restarts. A message may be delivered several times, also in
different files: the reader of the served rows reduces them by ``msg_id``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SOURCE_NAME = "counter_batches"
SCHEMA = "source_id bigint, batch_id bigint, msg_id bigint, seq bigint, num bigint"


def _arrow_schema():
    import pyarrow as pa
    return pa.schema([(name, pa.int64()) for name in
                      ("source_id", "batch_id", "msg_id", "seq", "num")])


ARROW_SCHEMA = _arrow_schema()


def _parquet_files(path: str) -> list[str]:
    """The parquet files of a folder, or the file itself; as in Spark, names with a leading _ or . are unfinished or hidden."""
    if not os.path.isdir(path):
        return [path] if os.path.exists(path) else []
    found = []
    for root, folders, files in os.walk(path):
        folders[:] = [f for f in folders if not f.startswith(".") and (not f.startswith("_") or "=" in f)]
        found += [os.path.join(root, f) for f in files if f.endswith(".parquet") and not f.startswith(("_", "."))]
    return sorted(found)


class RowGroup(InputPartition):
    def __init__(self, file: str, group: int):
        self.file = file
        self.group = group


class CounterBatchReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.row_groups: dict[str, int] = {}

    def initialOffset(self) -> dict:
        return {"row_groups": {}}

    def latestOffset(self) -> dict:
        # Only the footers of new files are read here.
        import pyarrow.parquet as pq
        files = _parquet_files(self.path)
        for f in files:
            if f not in self.row_groups:
                self.row_groups[f] = pq.read_metadata(f).num_row_groups
        return {"row_groups": {f: self.row_groups[f] for f in files}}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        served = start["row_groups"]
        return [RowGroup(f, g) for f, groups in end["row_groups"].items() if f not in served for g in range(groups)]

    def read(self, partition: RowGroup) -> Iterator:
        import pyarrow as pa
        import pyarrow.parquet as pq
        with pq.ParquetFile(partition.file) as file:
            for batch in file.iter_batches(row_groups=[partition.group], columns=ARROW_SCHEMA.names):
                yield from pa.Table.from_batches([batch]).select(ARROW_SCHEMA.names).cast(ARROW_SCHEMA).to_batches()

    def commit(self, end: dict) -> None:
        # Progress is recorded in the query's offset and commit logs.
        return None


class CounterBatchSource(DataSource):
    """``spark.readStream.format("counter_batches").option("path", ...)``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return CounterBatchReader(self.options)


def register(spark) -> str:
    """Registers the source with ``spark`` and returns its format name.

    The package is pickled by value (see ``ledgerflow``), so the Python
    processes that plan and read the source need nothing but PySpark itself.
    """
    spark.dataSource.register(CounterBatchSource)
    return SOURCE_NAME
