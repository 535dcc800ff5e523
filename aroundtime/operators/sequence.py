"""Running aggregates along time, bucketed so that no key sits in one task.

A running window ``partitionBy(key).orderBy(time)`` puts every row of a key in
one task. One busy device, or all rows with a NULL device, can hold a large
share of a table, and neither AQE nor more partitions split such a partition.

``running_window`` therefore partitions by (key, time bucket) and restores
the history before each bucket with a *carry row*:

1. Aggregate each (key, bucket) once (a partial, map-side aggregation).
2. Over that small table, compute for each bucket the aggregate of all
   earlier buckets of the key (or, for ``prev``, the last row of the previous
   non-empty bucket).
3. Union one carry row per (key, bucket) into the data, sorted first in its
   bucket, and run the ordinary running window per (key, bucket).

The result equals the unbucketed window for ``max``, ``min``, ``sum`` and the
previous row's value, with one full shuffle of the data and a second pass over
it that is aggregated map-side. The values to aggregate are worked out on both
sides of the shuffle rather than sent through it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aroundtime.functions.timecols import epoch_micros

# Width of the buckets of every key. It is fixed, so a row with a broken clock
# changes nothing for the others of its key, and no pass measures the data.
BUCKET_SECONDS = 3_600

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}


def bucket_of(us: Column, bucket_seconds: int) -> Column:
    """Number of the time bucket of ``us`` (microseconds since 1970)."""
    return F.floor(us / F.lit(bucket_seconds * 1_000_000)).cast("long")


@dataclass(frozen=True)
class Running:
    """One running output column.

    ``kind`` is ``max``, ``min`` or ``sum`` (over all rows up to and including
    the current one, or before it when ``inclusive`` is False), or ``prev``:
    the previous row's value wrapped as ``struct(v)``, NULL for the first row
    of a key, so that a NULL value and a missing row stay apart. With
    ``reverse`` the rows are walked in descending order (time and
    ``tiebreak`` descending), so ``min`` gives the least value at or after a
    row and ``prev`` the next row's value.
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True
    reverse: bool = False

    def __post_init__(self):
        if self.kind not in ("max", "min", "sum", "prev"):
            raise ValueError(f"unknown running kind {self.kind!r}")


def running_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    specs: Sequence[Running],
    tiebreak: Sequence[str] = (),
    peers: Sequence[str] = (),
    reverse: bool = False,
    bucket_seconds: int = BUCKET_SECONDS,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add running columns to ``df``, ordered by ``time_col``, then ``peers``
    (always ascending) and ``tiebreak`` (descending for reversed specs).

    ``reverse`` reverses every spec. Rows with a NULL ``time_col`` are
    dropped. Keys may be NULL; NULL keys form one group, as in
    ``Window.partitionBy``. Specs in both directions share one shuffle: the
    data and its carry rows are exchanged once and sorted per direction.
    ``keep_bucket`` keeps the bucket column ``_rw_b`` in the result, and a
    ``df`` that already has one keeps it.
    """
    keys = list(keys)
    specs = [Running(s.name, s.kind, s.expr, s.inclusive, s.reverse or reverse) for s in specs]
    located = df.where(F.col(time_col).isNotNull())
    if "_rw_b" not in df.columns:
        located = located.withColumn("_rw_b", bucket_of(epoch_micros(time_col), bucket_seconds))
    values = {s.name: F.struct(s.expr.alias("v")) if s.kind == "prev" else s.expr for s in specs}

    order_key = F.struct(*[F.col(c) for c in [time_col, *tiebreak]])
    summary_aggs = []
    for s in specs:
        v = values[s.name]
        if s.kind == "prev":
            last_of = F.min_by if s.reverse else F.max_by
            summary_aggs.append(last_of(v, order_key).alias(s.name))
        else:
            summary_aggs.append(_AGG[s.kind](v).alias(s.name))
    summary = located.groupBy(*keys, "_rw_b").agg(*summary_aggs)

    carry_cols = []
    for s in specs:
        by_bucket = Window.partitionBy(*keys).orderBy(F.col("_rw_b").desc() if s.reverse else F.col("_rw_b"))
        if s.kind == "prev":
            carry_cols.append(F.lag(s.name).over(by_bucket).alias(f"_rw_c_{s.name}"))
        else:
            earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
            carry_cols.append(_AGG[s.kind](s.name).over(earlier).alias(f"_rw_c_{s.name}"))
    carry = summary.select(*keys, "_rw_b", *carry_cols, F.lit(True).alias("_rw_carry"))

    rows = located.withColumn("_rw_carry", F.lit(False)).unionByName(carry, allowMissingColumns=True)
    rows = rows.repartition(*keys, "_rw_b")
    outs = {}
    for s in specs:
        direction = (lambda c: F.col(c).desc()) if s.reverse else (lambda c: F.col(c).asc())
        in_bucket = Window.partitionBy(*keys, "_rw_b").orderBy(
            F.col("_rw_carry").desc(),
            direction(time_col),
            *[F.col(c).asc() for c in peers],
            *[direction(c) for c in tiebreak],
        )
        # The carry row holds the history before the bucket (in this spec's
        # direction); real rows hold their own value.
        v = F.when(F.col("_rw_carry"), F.col(f"_rw_c_{s.name}")).otherwise(values[s.name])
        if s.kind == "prev":
            outs[s.name] = F.lag(v).over(in_bucket)
        else:
            frame = in_bucket.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
            outs[s.name] = _AGG[s.kind](v).over(frame)
    helper = ["_rw_carry", *[f"_rw_c_{s.name}" for s in specs]]
    if not keep_bucket:
        helper.append("_rw_b")
    return rows.withColumns(outs).where(~F.col("_rw_carry")).drop(*helper)


def trailing_count_halo(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    span_seconds: int,
    counts: dict[str, Column],
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """For every row, sums of ``counts`` over the key's rows in [t - span, t].

    A RANGE frame needs the preceding ``span`` of history. Rows are put in
    (key, bucket) partitions and each row is also copied, as context only, into
    the next bucket when it lies within ``span`` of that bucket's start. The
    copies cost span / bucket of the data and no row waits for a whole key.
    All rows at the same time count for each other (peers of a RANGE frame).
    """
    if span_seconds >= bucket_seconds:
        raise ValueError("span must be shorter than the bucket")
    span = span_seconds * 1_000_000
    us = epoch_micros(time_col)
    data = df.where(F.col(time_col).isNotNull()).withColumns(
        {
            "_tc_us": us,
            "_tc_b": bucket_of(us, bucket_seconds),
            "_tc_ctx_b": bucket_of(us + F.lit(span), bucket_seconds),
        }
    )
    # A row within one span of the start of its key's next bucket is also
    # context for that bucket: exactly when t + span falls in another bucket.
    own = data.withColumn("_tc_ctx", F.lit(False))
    ctx = (
        data.where(F.col("_tc_ctx_b") != F.col("_tc_b"))
        .withColumn("_tc_b", F.col("_tc_ctx_b"))
        .withColumn("_tc_ctx", F.lit(True))
    )
    frame = (
        Window.partitionBy(*keys, "_tc_b")
        .orderBy("_tc_us")
        .rangeBetween(-span, 0)
    )
    both = own.unionByName(ctx)
    return (
        both.withColumns({name: F.sum(c).over(frame) for name, c in counts.items()})
        .where(~F.col("_tc_ctx"))
        .drop("_tc_us", "_tc_b", "_tc_ctx", "_tc_ctx_b")
    )
