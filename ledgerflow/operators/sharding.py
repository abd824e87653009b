"""Laying rows out for ``n`` consumers: balanced shards, key shards and fan-out.

Each function labels rows with the consumer that would process them, and can
also physically partition the data that way, so a downstream per-consumer
step runs without a further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shard_balanced(df: DataFrame, n: int, id_col: str = "msg_id", out: str = "shard") -> DataFrame:
    """Spreads rows evenly over ``n`` shards, independent of any key skew.

    The shard is a hash of the row's unique id, which is reproducible across
    reruns (unlike a random pick) and even for any distribution of other
    columns.
    """
    return df.withColumn(out, F.pmod(F.xxhash64(F.col(id_col)), F.lit(n)).cast("bigint"))


def shard_by_key(df: DataFrame, keys: Sequence[str], n: int, out: str = "shard",
                 partition: bool = False) -> DataFrame:
    """Sends all rows with equal ``keys`` (nulls equal) to the same of ``n`` shards.

    With ``partition=True`` the rows are also hash-partitioned into ``n``
    partitions by the same keys.
    """
    labelled = df.withColumn(out, F.pmod(F.hash(*[F.col(k) for k in keys]), F.lit(n)).cast("bigint"))
    return labelled.repartition(n, *keys) if partition else labelled


def fan_out_all(df: DataFrame, n: int | str, out: str = "consumer") -> DataFrame:
    """One copy of each row per consumer ``0 .. n-1``.

    ``n`` is a constant or the name of a per-row column. The copies come from
    ``explode(sequence(...))`` inside each task: no join and no shuffle.
    """
    count = F.lit(n) if isinstance(n, int) else F.col(n)
    return df.withColumn(out, F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                   count.cast("bigint") - F.lit(1))))
