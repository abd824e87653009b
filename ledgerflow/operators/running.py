"""Distributed running aggregates: running sums, ranks, running minima and the
previous value in order.

A running aggregate over one global order (or over a hot key) written as a
plain ``Window.orderBy`` moves every row of the key into one task. Here rows
are first cut into buckets by approximate quantiles of a numeric order column,
so every bucket holds about the same number of rows whatever the key skew:

1. ``approxQuantile`` gives ``n - 1`` cut points (one pass, bounded memory;
   only the cut points reach the driver).
2. Each row gets its bucket by binary search over the cut points in the JVM
   (``Bucketizer``), so bucket numbers follow the order.
3. Only busy keys need buckets. A sketch of bounded size finds the most
   frequent ones; the rows of any other key stay together (bucket null).
4. One row per busy key and bucket holds the carry: the aggregate of all earlier
   buckets of the key. However many rows and keys there are, this table has at
   most ``busy keys x buckets`` rows.
5. Each carry row goes before the rows of its bucket, and one window per
   ``(key, bucket)`` runs over both. So rows are shuffled once, without a join.

The order columns must identify a row uniquely within a key; ties would make
the result depend on the plan, as with any running aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import checkpoint_root, shuffle_partitions

_ORD = "_lf_ord"
_BUCKET = "_lf_bucket"
_VAL = "_lf_val"
_CARRY = "_lf_carry"
_BAGG = "_lf_bagg"

KINDS = ("sum", "min", "max", "last")


def numeric_order(df: DataFrame, col: str) -> Column:
    """A double that sorts like ``col`` (timestamps as epoch microseconds)."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        c = F.unix_micros(c.cast("timestamp"))
    elif isinstance(dtype, T.DateType):
        c = F.unix_date(c)
    return c.cast("double")


def order_buckets(df: DataFrame, order_value: Column, n_buckets: int | None = None,
                  out: str = _BUCKET,
                  cut_source: DataFrame | None = None) -> DataFrame:
    """Add ``out``: an order-preserving bucket number from quantile cut points.

    The cut points only balance the buckets; any cut points give the same
    results. ``cut_source`` (one numeric or timestamp column) lets a caller
    take them from a cheap projection of the raw input instead of evaluating
    ``df`` an extra time. Cut points are off by a tenth of a bucket at most, so
    more buckets always mean smaller ones, down to rows of one order value.
    """
    n = n_buckets or max(4, 2 * shuffle_partitions(df.sparkSession))
    staged = df.withColumn(_ORD, F.coalesce(order_value.cast("double"), F.lit(float("-inf"))))
    probs = [i / n for i in range(1, n)]
    if cut_source is not None:
        src = cut_source.select(numeric_order(cut_source, cut_source.columns[0]).alias(_ORD))
    else:
        src = staged
    cuts = src.approxQuantile(_ORD, probs, 0.1 / n) if probs else []
    finite = sorted({c for c in cuts if c not in (float("inf"), float("-inf"))})
    if not finite:
        return staged.withColumn(out, F.lit(0)).drop(_ORD)
    splits = [float("-inf")] + finite + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=_ORD, outputCol=out,
                          handleInvalid="keep").transform(staged)
    return bucketed.withColumn(out, F.col(out).cast("int")).drop(_ORD)


def _window_agg(kind: str, col: str) -> Column:
    if kind == "sum":
        return F.sum(col)
    if kind == "min":
        return F.min(col)
    if kind == "max":
        return F.max(col)
    return F.last(col, ignorenulls=True)


def _is_busy(df: DataFrame, keys: Sequence[str]) -> Column:
    """Whether a row has one of the most frequent ``keys``: up to ten for each task of a shuffle.

    All rows of any other key are a small part of what one task takes. Keys are
    told apart by their hashes; two keys with one hash are both busy.
    """
    most = min(10 * shuffle_partitions(df.sparkSession), 100_000)
    hashed = f"xxhash64({', '.join(f'`{k}`' for k in keys)})"
    top = df.agg(F.expr(f"approx_top_k({hashed}, {most}, {10 * most})")).first()[0]
    # As text, a long list takes far less time than as one column for each value.
    return F.expr(f"{hashed} IN ({', '.join(str(key.item) for key in top) or 'NULL'})")


def running_agg(df: DataFrame, value: Column | str, order: Sequence[str],
                keys: Sequence[str] = (), out: str = "total", kind: str = "sum",
                exclusive: bool = False, descending: bool = False,
                bucket_on: str | None = None, n_buckets: int | None = None,
                cut_source: DataFrame | None = None, materialize: bool = False) -> DataFrame:
    """Add ``out``: the ``kind`` aggregate of ``value`` over the rows of the same
    ``keys`` before this row in ``order`` (and the row itself unless
    ``exclusive``).

    ``kind`` is ``sum`` (nulls add nothing), ``min``, ``max`` or ``last`` (the
    latest non-null value). ``descending`` walks the order backwards, which
    gives suffix aggregates. ``bucket_on`` names the numeric or timestamp
    column used to cut buckets (default: the first order column);
    ``cut_source`` optionally supplies that column's values from a cheaper
    input. Null keys form one group.

    With ``materialize`` the input is first written once with a reliable
    ``checkpoint()`` under ``spark.checkpoint.dir``. Use it when the input is
    itself an aggregation or join: all passes then read that copy instead of
    evaluating the input again, and a lost executor does not force a
    recomputation from the source. Only then are busy keys looked for, which
    takes a pass of its own; otherwise every key is cut into buckets.
    """
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}")
    v = F.col(value) if isinstance(value, str) else value
    keys = list(keys)
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    staged = order_buckets(df.withColumn(_VAL, v), numeric_order(df, bucket_on or order[0]), n_buckets,
                           cut_source=cut_source)
    if keys and materialize:
        staged = staged.withColumn(_BUCKET, F.when(_is_busy(df, keys), F.col(_BUCKET)))

    if kind == "last":
        pick = F.min_by if descending else F.max_by
        bucket_agg = pick(F.col(_VAL), F.when(F.col(_VAL).isNotNull(), F.struct(*order)))
    else:
        bucket_agg = _window_agg(kind, _VAL)
    bucket_sort = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
    earlier = Window.partitionBy(*keys).orderBy(bucket_sort) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = (staged.where(F.col(_BUCKET).isNotNull())
             .groupBy(*keys, _BUCKET).agg(bucket_agg.alias(_BAGG))
             .select(*keys, _BUCKET, _window_agg(kind, _BAGG).over(earlier).alias(_VAL), F.lit(True).alias(_CARRY))
             .where(F.col(_VAL).isNotNull()))

    rows = staged.withColumn(_CARRY, F.lit(False)).unionByName(carry, allowMissingColumns=True)
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    upper = -1 if exclusive else Window.currentRow
    in_bucket = Window.partitionBy(*keys, _BUCKET).orderBy(F.col(_CARRY).desc(), *sort) \
        .rowsBetween(Window.unboundedPreceding, upper)
    result = _window_agg(kind, _VAL).over(in_bucket)
    if kind == "sum":
        result = F.coalesce(result, F.lit(0)).cast("bigint")
    return rows.withColumn(out, result).where(~F.col(_CARRY)).drop(_CARRY, _BUCKET, _VAL)


def running_total(df: DataFrame, value: Column | str, order: Sequence[str],
                  keys: Sequence[str] = (), out: str = "total",
                  bucket_on: str | None = None, n_buckets: int | None = None,
                  cut_source: DataFrame | None = None, materialize: bool = False) -> DataFrame:
    """Add ``out``: 64-bit sum of ``value`` (nulls add 0) up to and including the row."""
    v = F.col(value) if isinstance(value, str) else value
    return running_agg(df, v.cast("bigint"), order, keys, out, "sum",
                       bucket_on=bucket_on, n_buckets=n_buckets, cut_source=cut_source,
                       materialize=materialize)


def running_count(df: DataFrame, order: Sequence[str], keys: Sequence[str] = (),
                  out: str = "cnt", bucket_on: str | None = None,
                  n_buckets: int | None = None, cut_source: DataFrame | None = None,
                  materialize: bool = False) -> DataFrame:
    """Add ``out``: 1-based position of the row within its key in ``order``."""
    return running_total(df, F.lit(1), order, keys, out, bucket_on, n_buckets, cut_source,
                         materialize)


def rank0(df: DataFrame, order: Sequence[str], keys: Sequence[str] = (),
          out: str = "rank", bucket_on: str | None = None,
          cut_source: DataFrame | None = None, materialize: bool = False) -> DataFrame:
    """Add ``out``: 0-based position of the row within its key in ``order``."""
    tmp = "_lf_rank1"
    return running_count(df, order, keys, tmp, bucket_on, cut_source=cut_source,
                         materialize=materialize) \
        .withColumn(out, F.col(tmp) - F.lit(1)).drop(tmp)


def previous_value(df: DataFrame, value: str, order: Sequence[str], keys: Sequence[str] = (),
                   out: str = "prev", bucket_on: str | None = None,
                   cut_source: DataFrame | None = None, materialize: bool = False) -> DataFrame:
    """Add ``out``: the latest non-null ``value`` of an earlier row of the key."""
    return running_agg(df, value, order, keys, out, "last", exclusive=True, bucket_on=bucket_on,
                       cut_source=cut_source, materialize=materialize)
