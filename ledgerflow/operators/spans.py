"""Which points lie in which spans, along an order, without pairing them.

Starts and ends of spans and the points are put in one order; a running total
over it tells how many spans are open at each point, or how many points lie
before each end of a span. The running total cuts a large key into many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.running import rank0, running_agg, running_total
from ledgerflow.session import checkpoint_root


def with_spans_over(points: DataFrame, spans: DataFrame, key: str, at: str, first: str, last: str, span_id: str, out: str) -> DataFrame:
    """``key`` and ``at`` of every point with ``out``, the number of ``spans`` of its key from ``first`` to ``last``, both included.

    A span without a first or last, or with the last before the first, covers nothing.
    """
    spans = spans.where(F.col(first) <= F.col(last))
    events = (points.select(key, at, F.lit(1).alias("_lf_kind"), F.lit(0).cast("bigint").alias("_lf_id"), F.lit(0).alias("_lf_step"))
              .union(spans.select(key, first, F.lit(0), span_id, F.lit(1)))
              .union(spans.select(key, last, F.lit(2), span_id, F.lit(-1))))
    opened = running_total(events, "_lf_step", [at, "_lf_kind", "_lf_id"], [key], out=out, materialize=True)
    return opened.where("_lf_kind = 1").select(key, at, out)


def spans_with_points(spans: DataFrame, points: DataFrame, key: str, ids: list[str], first: str, last: str, at: str) -> DataFrame:
    """Distinct ``ids`` of the spans that hold a point of their key after ``first`` and not after ``last``."""
    none = [F.lit(None).cast(spans.schema[i].dataType).alias(i) for i in ids]
    events = (points.select(key, at, F.lit(0).alias("_lf_side"), *none)
              .union(spans.select(key, first, F.lit(-1), *ids)).union(spans.select(key, last, F.lit(1), *ids)))
    # Points come before ends of spans at the same moment, so each end counts those up to it.
    events = events.withColumn("_lf_end", F.abs("_lf_side"))
    before = running_total(events, F.when(F.col("_lf_end") == 0, 1), [at, "_lf_end", *ids, "_lf_side"], [key], out="_lf_before", materialize=True)
    return (before.where("_lf_end = 1").groupBy(*ids).agg(F.sum(F.col("_lf_before") * F.col("_lf_side")).alias("_lf_inside"))
            .where("_lf_inside > 0").select(*ids))


def with_least_over(points: DataFrame, spans: DataFrame, key: str, at: str, first: str, last: str, value: str, out: str) -> DataFrame:
    """Adds to every point ``out``, the least ``value`` of the spans of its key from ``first`` to ``last``, both included; null if none.

    ``at``, ``first`` and ``last`` are whole numbers. The starts and ends of
    spans cut the order into sections. A span is the union of a few blocks of
    1, 2, 4, ... sections, so sections look up one block of each size, and
    points take the value of the section they lie in.
    """
    checkpoint_root(points.sparkSession)
    spans = spans.where(F.col(first) <= F.col(last)).select(
        F.col(key).alias("_lf_k"), F.col(first).alias("_lf_from"), (F.col(last) + 1).alias("_lf_to"), F.col(value).alias("_lf_least"))
    spans = spans.groupBy("_lf_k", "_lf_from", "_lf_to").agg(F.min("_lf_least").alias("_lf_least"))
    cuts = spans.select("_lf_k", F.explode(F.array("_lf_from", "_lf_to")).alias("_lf_at")).distinct()
    sections = rank0(cuts, ["_lf_at"], ["_lf_k"], "_lf_i", materialize=True).checkpoint()
    starts, ends = (sections.select("_lf_k", F.col("_lf_at").alias(side), F.col("_lf_i").alias(f"{side}_i")) for side in ("_lf_from", "_lf_to"))
    placed = spans.join(starts, ["_lf_k", "_lf_from"]).join(ends, ["_lf_k", "_lf_to"]).checkpoint()
    widest = placed.agg(F.max(F.col("_lf_to_i") - F.col("_lf_from_i"))).first()[0] or 1
    sizes = F.explode(F.array(*[F.lit(1 << i).cast("bigint") for i in range(widest.bit_length())])).alias("_lf_size")

    # Per size, a span takes an odd block at either end; pairs of blocks between them are left to the next size.
    block = placed.select("_lf_k", "_lf_least", "_lf_from_i", "_lf_to_i", sizes).select(
        "_lf_k", "_lf_least", "_lf_size", F.expr("(_lf_from_i + _lf_size - 1) div _lf_size").alias("a"), F.expr("_lf_to_i div _lf_size").alias("b"))
    odd = F.array(F.when(F.col("a") % 2 == 1, F.col("a")), F.when(F.col("b") % 2 == 1, F.col("b") - 1))
    blocks = (block.where("a < b").select("_lf_k", "_lf_size", "_lf_least", F.explode(odd).alias("_lf_block")).where("_lf_block is not null")
              .groupBy("_lf_k", "_lf_size", "_lf_block").agg(F.min("_lf_least").alias("_lf_least")))
    found = (sections.select("*", sizes).withColumn("_lf_block", F.expr("_lf_i div _lf_size"))
             .join(blocks, ["_lf_k", "_lf_size", "_lf_block"], "left").groupBy("_lf_k", "_lf_at").agg(F.min("_lf_least").alias("_lf_least")))

    # A struct around the value lets a section without spans end the one before it.
    events = (points.withColumns({"_lf_point": F.lit(1), "_lf_section": F.lit(None).cast(found.select(F.struct("_lf_least")).schema[0].dataType)})
              .unionByName(found.select(F.col("_lf_k").alias(key), F.col("_lf_at").alias(at), F.lit(0).alias("_lf_point"),
                                        F.struct("_lf_least").alias("_lf_section")), allowMissingColumns=True))
    over = running_agg(events, "_lf_section", [at, "_lf_point"], [key], "_lf_in", "last", materialize=True)
    return over.where("_lf_point = 1").withColumn(out, F.col("_lf_in._lf_least")).drop("_lf_point", "_lf_section", "_lf_in")
