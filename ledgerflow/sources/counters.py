"""Counter sources: the sequence 0, 1, 2, ... as a table or as a stream.

``counter_sequence`` is a distributed ``range`` (no data on the driver);
``keyed_counter`` adds the value's parity as a routing key; ``counter_stream``
emits a fixed number of new values per micro-batch with Spark's
``rate-micro-batch`` source, whose offsets live in the query checkpoint, so a
restarted query goes on where it stopped and a replayed batch repeats the
same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.scalar import remainder_flag


def counter_sequence(spark: SparkSession, n: int, num_partitions: int | None = None) -> DataFrame:
    """``seq`` and ``num`` = 0 .. n-1."""
    return spark.range(0, n, 1, num_partitions).select(F.col("id").alias("seq"),
                                                       F.col("id").alias("num"))


def keyed_counter(spark: SparkSession, n: int, num_partitions: int | None = None) -> DataFrame:
    """The counter with ``flag`` = its remainder by 2 (the routing key)."""
    return counter_sequence(spark, n, num_partitions).withColumn("flag", remainder_flag("num"))


def counter_stream(spark: SparkSession, rows_per_batch: int = 1000,
                   num_partitions: int | None = None) -> DataFrame:
    """A stream of ``seq``/``num`` values, ``rows_per_batch`` new ones per micro-batch."""
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch))
    if num_partitions:
        reader = reader.option("numPartitions", str(num_partitions))
    return reader.load().select(F.col("value").alias("seq"), F.col("value").alias("num"))
