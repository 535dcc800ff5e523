"""Row numbers over a whole table, without sorting it in one task.

``row_number`` over a global window sends every row to one task. Here the rows
are sorted in ranges, one per partition; a count per partition then gives the
first number of each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aroundtime.config import stable

_PLACE_BITS = 33  # monotonically_increasing_id keeps a row's place in its partition in the lower 33 bits


def with_row_numbers(df: DataFrame, order: Sequence[str | Column], name: str = "row_no") -> DataFrame:
    """``df`` sorted by ``order``, with the row's number from 0 as ``name``.

    The partitions of the result follow each other in the order of the rows,
    so a writer that makes one file per partition keeps it. Rows that are equal
    in ``order`` are numbered in any order. The sorted rows are kept in the
    checkpoint folder, as another sort may cut the ranges elsewhere; ``df``
    itself is read twice, once for a sample of the sort keys.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stable(ranged.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", _PLACE_BITS)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, however many rows the table has.
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = F.col("_place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .select(*df.columns, (F.col("_start") + within).alias(name))
    )
