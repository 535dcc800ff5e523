"""Splits and bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a third of the ids, by
    the CRC-32 of the id written as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def sample_per_class(ids: DataFrame, class_col: str, rows: int, id_col: str = "doc_id", parts: int = 32) -> DataFrame:
    """About ``rows`` rows of each class at most, picked by a hash of the id.

    Each class is sampled in ``parts`` parts, so that no task sorts a whole
    class.
    """
    order = F.xxhash64(id_col, F.lit("sample"))
    window = Window.partitionBy(class_col, "_part").orderBy(order, id_col)
    return (
        ids.withColumn("_part", F.pmod(F.xxhash64(id_col), F.lit(parts)))
        .withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") <= -(-rows // parts))
        .drop("_part", "_rank")
    )
