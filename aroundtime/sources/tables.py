"""Loading the input tables by name, with a clear error for what is missing.

Tables are Parquet folders or files named ``<table>.parquet`` under one data
folder. Columns are selected by name, so Catalyst prunes the scan to them and
the column order of the files does not matter.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# Columns of the input tables, by table.
DISPATCH_COLUMNS = ["order_id", "device_id", "order_creation_time", "channel", "outcome", "courier_note"]
POLL_COLUMNS = ["seq", "device_id", "creation_time", "status_code", "error_code", "received_at"]
CONNECTIVITY_COLUMNS = ["seq", "device_id", "creation_time", "status", "received_at"]
BUNDLE_COLUMNS = ["path", "modified_at", "length", "content"]

TABLE_COLUMNS = {
    "dispatches": DISPATCH_COLUMNS,
    "polls": POLL_COLUMNS,
    "connectivity_log": CONNECTIVITY_COLUMNS,
    "bundles": BUNDLE_COLUMNS,
}


class MissingInputError(ValueError):
    """A table or a column that a job needs is absent."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read table ``name`` from ``data_dir``, keeping ``columns`` (by name).

    ``columns`` defaults to the table's known columns. Raises
    ``MissingInputError`` naming the table or the first missing column.
    """
    path = table_path(data_dir, name)
    if "://" not in path and not os.path.exists(path):
        raise MissingInputError(f"table {name!r} not found at {path}")
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise MissingInputError(f"table {name!r} could not be read at {path}: {exc}") from exc
    wanted = list(columns) if columns is not None else TABLE_COLUMNS.get(name, df.columns)
    have = set(df.columns)
    for c in wanted:
        if c not in have:
            raise MissingInputError(f"table {name!r} has no column {c!r}")
    return df.select(*wanted)


def load_dataset(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three tables of the report: dispatches, polls, connectivity_log."""
    return (
        read_table(spark, data_dir, "dispatches"),
        read_table(spark, data_dir, "polls"),
        read_table(spark, data_dir, "connectivity_log"),
    )
