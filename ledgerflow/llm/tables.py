"""Helpers that several operators share: stored intermediate tables and running sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root

#: Parts into which each group's rows are spread for running sums.
CELLS = 512


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table with whole texts, whose rows go to Python workers a thousand at a time.

    Spark's default of 10,000 can take hundreds of megabytes in every worker.
    The setting stays on the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder; later steps read the copy,
    also after the loss of an executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def sum_before(df: DataFrame, groups: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Adds ``name``, the sum of ``value`` over the earlier rows of the row's group.

    Rows are in a fixed random order: by cells, which are ranges of a hash of the
    ``order`` columns, then by these columns. A window spans one cell of one
    group, and each cell starts from the sum of those before it, so a group
    that holds most rows is spread over many tasks. Rows equal in all ``order``
    columns come in any order. ``df`` is read twice; store it first.
    """
    df = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(CELLS))).withColumn("_value", value.cast("long"))
    keys = [F.coalesce(F.col(g).cast("string"), F.lit("")) for g in groups] + [F.col(g).isNull() for g in groups]
    df = df.withColumn("_group", F.struct(*keys) if keys else F.lit(0))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    cells = df.groupBy("_group", "_cell").agg(F.sum("_value").alias("_sum"))
    cells = cells.select("_group", "_cell", F.coalesce(
        F.sum("_sum").over(earlier.partitionBy("_group").orderBy("_cell")), F.lit(0)).alias("_cell_start"))
    inside = F.coalesce(F.sum("_value").over(earlier.partitionBy("_group", "_cell").orderBy(*order)), F.lit(0))
    return (df.withColumn("_inside", inside).join(cells, ["_group", "_cell"])
            .withColumn(name, F.col("_cell_start") + F.col("_inside"))
            .drop("_group", "_cell", "_value", "_inside", "_cell_start"))
