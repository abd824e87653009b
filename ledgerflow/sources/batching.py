"""Cutting ordered rows into numbered batches.

Three cuts are offered: consecutive batches of at most ``size`` rows per source
(a batch source), ``k`` full replays of those batches (a cycling source), and
``take`` rows of every log partition per transactional batch. All positions
come from the skew-safe rank of :mod:`ledgerflow.operators.running`, so one
very large source or partition does not end up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.running import rank0


def fixed_size_batches(rows: DataFrame, order: Sequence[str], keys: Sequence[str] = (),
                       size: int = 3, out: str = "batch_id",
                       materialize: bool = False) -> DataFrame:
    """Adds ``out`` = (0-based position within ``keys`` by ``order``) div ``size``."""
    ranked = rank0(rows, order, keys, out="_lf_pos", materialize=materialize)
    return ranked.withColumn(out, F.floor(F.col("_lf_pos") / F.lit(size)).cast("bigint")) \
        .drop("_lf_pos")


def cyclic_batches(rows: DataFrame, order: Sequence[str], keys: Sequence[str] = (),
                   size: int = 3, passes: int = 3, cycle: str = "cycle_no",
                   out: str = "batch_id", materialize: bool = False) -> DataFrame:
    """Replays every key's rows ``passes`` times in batches of ``size``.

    In pass ``c`` row ``i`` (of ``n``) goes to batch
    ``c * ceil(n / size) + i div size``: no batch spans two passes and batch
    ids run on without gaps. The per-key row count is an aggregation joined
    back on the key, and the passes are generated in each task.
    """
    ranked = rank0(rows, order, keys, out="_lf_pos", materialize=materialize)
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_lf_n")) if keys else \
        rows.agg(F.count(F.lit(1)).alias("_lf_n"))
    joined = ranked.join(sizes, on=list(keys), how="inner") if keys else ranked.crossJoin(sizes)
    per_pass = F.ceil(F.col("_lf_n") / F.lit(size))
    return (joined
            .withColumn(cycle, F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                    F.lit(passes - 1).cast("bigint"))))
            .withColumn(out, (F.col(cycle) * per_pass
                              + F.floor(F.col("_lf_pos") / F.lit(size))).cast("bigint"))
            .drop("_lf_pos", "_lf_n"))


def partition_batches(log: DataFrame, part: str = "log_part", order: str = "log_offset",
                      take: int = 3, out: str = "batch_id") -> DataFrame:
    """Batch ``b`` takes the rows ranked ``take*b .. take*b + take - 1`` of every partition."""
    return fixed_size_batches(log, [order], [part], take, out)
