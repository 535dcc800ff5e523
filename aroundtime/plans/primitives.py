"""The building blocks of the report, each run on its own over the tables.

Every function here applies one operator of the report pipeline to the whole
input tables: projections, filters, joins, counts, ranks and scalar
functions. They document, and let one check, each step in isolation.
Ranks are taken per (device, day) or per order, never over a whole device
history, so no single device fills one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aroundtime.functions.labels import NO_ERROR_LABEL, OFFLINE, code_text, fill_label
from aroundtime.functions.timecols import micros_between, minutes_between, seconds_between
from aroundtime.operators.relational import attach_features, equi_join, prefix_columns, top_per_group
from aroundtime.plans.report import (
    ANCHOR_COLUMNS,
    latest_status,
    nearest_polls,
    order_anchors,
    window_poll_counts_job,
)
from aroundtime.sources.csvio import parse_time
from aroundtime.sources.tables import TABLE_COLUMNS, read_table

ON_TIME_US = 60_000_000


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "polls")


def _anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_anchors(read_table(spark, data_dir, "dispatches", ANCHOR_COLUMNS))


def dataset_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three report tables by name; one row per table with its
    column and row counts (fails naming a missing table or column)."""
    parts = []
    for name in ("dispatches", "polls", "connectivity_log"):
        df = read_table(spark, data_dir, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), F.lit(len(TABLE_COLUMNS[name])).alias("columns"), "rows"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def project_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the poll columns the report reads."""
    return _polls(spark, data_dir).select("device_id", "creation_time", "status_code", "error_code")


def derive_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the status text and error label the report pivots on."""
    return _polls(spark, data_dir).select("seq", "status_code", "error_code").withColumns(
        {"status_text": code_text("status_code"), "error_label": fill_label("error_code", NO_ERROR_LABEL)}
    )


def rename_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename poll columns apart from order columns before a join."""
    return _polls(spark, data_dir).select("seq", "device_id", "creation_time").withColumnsRenamed(
        {"device_id": "poll_device_id", "creation_time": "poll_time"}
    )


def prefix_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix every poll column but the device id."""
    return prefix_columns(_polls(spark, data_dir), "poll_", keep=["device_id"])


def drop_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the feed index column from the polls."""
    return _polls(spark, data_dir).drop("seq")


def filter_between_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls that reached the platform within a minute (closed range)."""
    p = _polls(spark, data_dir)
    return p.where(micros_between("creation_time", "received_at").between(0, ON_TIME_US))


def filter_one_sided_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls created at or before their arrival time."""
    p = _polls(spark, data_dir)
    return p.where(F.col("creation_time") <= F.col("received_at"))


def filter_equal_and_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """OFFLINE status rows of known devices."""
    c = read_table(spark, data_dir, "connectivity_log")
    return c.where((F.col("status") == OFFLINE) & F.col("device_id").isNotNull())


def equi_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined with their device's status rows (inner, NULL matching
    NULL); clashing names get _x and _y."""
    orders = _anchors(spark, data_dir)
    status = read_table(spark, data_dir, "connectivity_log", ["device_id", "creation_time", "status"])
    return equi_join(orders, status, "device_id", "device_id", how="inner")


def right_outer_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status row of each order's device, keeping orders with none."""
    orders = _anchors(spark, data_dir)
    status = read_table(spark, data_dir, "connectivity_log", ["seq", "device_id", "creation_time", "status"])
    return equi_join(status, orders, "device_id", "device_id", how="right")


def multi_left_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with three feature tables attached by order_id."""
    anchors = _anchors(spark, data_dir)
    polls = _polls(spark, data_dir)
    counts = window_poll_counts_job(spark, data_dir)
    near = nearest_polls(anchors, polls).select("order_id", "prev_poll_time", "next_poll_time")
    latest = latest_status(anchors, read_table(spark, data_dir, "connectivity_log")).select(
        "order_id", F.col("status_time").alias("connectivity_time"), F.col("status").alias("connectivity_status")
    )
    return attach_features(anchors.select("order_id"), [counts, near, latest], "order_id")


def asof_backward_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest poll time at or before each order."""
    anchors = _anchors(spark, data_dir)
    near = nearest_polls(anchors, _polls(spark, data_dir))
    return anchors.select("order_id").join(near, "order_id", "left").select("order_id", "prev_poll_time")


def asof_forward_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest poll time at or after each order."""
    anchors = _anchors(spark, data_dir)
    near = nearest_polls(anchors, _polls(spark, data_dir))
    return anchors.select("order_id").join(near, "order_id", "left").select("order_id", "next_poll_time")


def asof_backward_payload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest status row at or before each order, with its status as
    logged (NULL kept); ties to the lowest seq."""
    anchors = _anchors(spark, data_dir)
    latest = latest_status(anchors, read_table(spark, data_dir, "connectivity_log"))
    return anchors.select("order_id").join(latest, "order_id", "left").select("order_id", "status_time", "status")


def group_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll rows per device (NULL device one group)."""
    return _polls(spark, data_dir).groupBy("device_id").agg(F.count(F.lit(1)).alias("polls"))


def group_count_multi_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll rows per device and status code, NULL codes skipped."""
    return (
        _polls(spark, data_dir)
        .where(F.col("status_code").isNotNull())
        .groupBy("device_id", "status_code")
        .agg(F.count(F.lit(1)).alias("polls"))
    )


def group_count_keep_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll rows per device and error code, NULL codes kept as a group."""
    return _polls(spark, data_dir).groupBy("device_id", "error_code").agg(F.count(F.lit(1)).alias("polls"))


def pivot_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls per device with one column per status code seen (sorted), 0 in
    empty cells; NULL codes are not pivoted."""
    p = _polls(spark, data_dir).where(F.col("status_code").isNotNull())
    pivoted = p.groupBy("device_id").pivot("status_code").agg(F.count(F.lit(1)))
    codes = [c for c in pivoted.columns if c != "device_id"]
    return pivoted.select(
        "device_id", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).alias(f"status_{c}") for c in codes]
    )


def _device_day(time_col: str = "creation_time") -> list:
    return [F.col("device_id"), F.to_date(time_col)]


def dense_rank_desc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each poll's dense rank within its device and day, latest first."""
    p = _polls(spark, data_dir).where(F.col("creation_time").isNotNull())
    w = Window.partitionBy(*_device_day()).orderBy(F.col("creation_time").desc())
    return p.select("seq", "device_id", "creation_time", F.dense_rank().over(w).alias("rank"))


def dense_rank_asc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each poll's dense rank within its device and day, earliest first."""
    p = _polls(spark, data_dir).where(F.col("creation_time").isNotNull())
    w = Window.partitionBy(*_device_day()).orderBy(F.col("creation_time").asc())
    return p.select("seq", "device_id", "creation_time", F.dense_rank().over(w).alias("rank"))


def row_number_desc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status row's position within its device and day, latest first,
    ties in feed order (lowest seq first)."""
    c = read_table(spark, data_dir, "connectivity_log").where(F.col("creation_time").isNotNull())
    w = Window.partitionBy(*_device_day()).orderBy(F.col("creation_time").desc(), F.col("seq").asc())
    return c.select("seq", "device_id", "creation_time", "status", F.row_number().over(w).alias("rank"))


def top1_with_ties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every poll at the last poll time of its device and day."""
    p = _polls(spark, data_dir).where(F.col("creation_time").isNotNull())
    p = p.withColumn("day", F.to_date("creation_time"))
    return top_per_group(p, ["device_id", "day"], [F.col("creation_time").desc()], k=1, keep_ties=True).drop("day")


def top1_single_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one latest status row of each device (ties to the lowest seq)."""
    c = read_table(spark, data_dir, "connectivity_log").where(F.col("creation_time").isNotNull())
    return top_per_group(c, ["device_id"], [F.col("creation_time").desc(), F.col("seq").asc()], k=1)


def parse_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll times as written in the bundles' polling members, parsed."""
    from aroundtime.plans.bundles import POLLING, data_lines, field_text, scan

    lines = data_lines(scan(read_table(spark, data_dir, "bundles")), POLLING.member)
    text = field_text("creation_time")
    return lines.select("path", "line_no", text.alias("text"), parse_time(text).alias("creation_time"))


def time_diff_minutes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay of each poll in fractional minutes."""
    p = _polls(spark, data_dir)
    return p.select("seq", minutes_between("creation_time", "received_at").alias("delay_minutes"))


def time_diff_seconds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay of each poll in fractional seconds."""
    p = _polls(spark, data_dir)
    return p.select("seq", seconds_between("creation_time", "received_at").alias("delay_seconds"))


def fill_null_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error codes with NULL replaced by WITHOUT_ERR."""
    p = _polls(spark, data_dir)
    return p.select("seq", fill_label("error_code", NO_ERROR_LABEL).alias("error_code"))


def fill_null_zero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed polls per ordered-to device, 0 for devices without any."""
    devices = read_table(spark, data_dir, "dispatches", ["device_id"]).where(
        F.col("device_id").isNotNull()
    ).distinct()
    failed = (
        _polls(spark, data_dir)
        .where(F.col("error_code").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("error_polls"))
    )
    return devices.join(failed, "device_id", "left").fillna(0, subset=["error_polls"])


def cast_integer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status codes as 64-bit integers."""
    return _polls(spark, data_dir).select("seq", F.col("status_code").cast("long").alias("status_code"))
