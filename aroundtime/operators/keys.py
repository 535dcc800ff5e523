"""Null-safe join keys.

A device id may be NULL on both sides. By default NULL matches NULL (the
report treats a missing id as one more device); with ``match_nulls=False``
NULL matches nothing, as in standard SQL.

Rather than joining with ``<=>`` (which Spark rewrites into ``coalesce`` and
``isnull`` keys of its own, hiding the partitioning of the inputs), each side
gets two plain columns: the key text with NULL replaced by an empty string, and
a flag telling whether it was NULL. Equality on both columns is exactly
null-safe equality, and both sides can be partitioned on them up front.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_cols(c: Column | str, prefix: str) -> dict[str, Column]:
    """The two plain key columns for one (possibly NULL) key."""
    c = F.col(c) if isinstance(c, str) else c
    return {f"{prefix}_k": F.coalesce(c.cast("string"), F.lit("")), f"{prefix}_kn": c.isNull()}


def with_key(df: DataFrame, c: str, prefix: str, match_nulls: bool = True) -> DataFrame:
    """Add ``<prefix>_k`` and ``<prefix>_kn`` to ``df``.

    With ``match_nulls=False`` rows whose key is NULL are dropped, because they
    can match nothing.
    """
    if not match_nulls:
        df = df.where(F.col(c).isNotNull())
    return df.withColumns(key_cols(c, prefix))


def key_equal(left_prefix: str, right_prefix: str) -> Column:
    """Join condition: both key columns equal."""
    return (F.col(f"{left_prefix}_k") == F.col(f"{right_prefix}_k")) & (
        F.col(f"{left_prefix}_kn") == F.col(f"{right_prefix}_kn")
    )
