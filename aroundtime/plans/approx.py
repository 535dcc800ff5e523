"""Approximate answers with bounded memory, for very large poll logs.

* distinct devices per hour: HyperLogLog++ (``approx_count_distinct``);
* gap quantiles per device: Greenwald-Khanna summaries
  (``percentile_approx``), with a rank error of 1/accuracy;
* the busiest failing devices: a frequent-items sketch (``approx_top_k``) of
  ``TRACKED`` items; an estimate is off by at most 3.5 / TRACKED of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.functions.timecols import floor_time
from aroundtime.plans.devices import poll_time_gaps
from aroundtime.sources.tables import read_table

# Relative standard deviation of the HyperLogLog++ estimate.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries (rank error <= n / accuracy).
QUANTILE_ACCURACY = 10_000
# Items that the frequent-items sketch tracks.
TRACKED = 10_000


def approx_hourly_active_devices(polls: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct devices per hour (exact set of hours)."""
    return (
        polls.where(F.col("device_id").isNotNull() & F.col("creation_time").isNotNull())
        .groupBy(floor_time("creation_time", 3600).alias("hour"))
        .agg(F.approx_count_distinct("device_id", rsd).cast("double").alias("devices_est"))
    )


def approx_hourly_active_devices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_hourly_active_devices(read_table(spark, data_dir, "polls"))


def approx_device_gap_quantiles(polls: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of each device's poll gaps (seconds)."""
    gaps = poll_time_gaps(polls).where(F.col("gap_us").isNotNull())
    seconds = F.col("gap_us").cast("double") / F.lit(1_000_000.0)
    q = F.percentile_approx(seconds, [0.5, 0.9, 0.99], accuracy)
    return (
        gaps.groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q"))
        .select(
            "device_id",
            "gaps",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_device_gap_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_device_gap_quantiles(read_table(spark, data_dir, "polls"))


def heavy_hitters(keys: DataFrame, key: str, top: int, counters: int = TRACKED) -> DataFrame:
    """Approximate ``top`` most frequent values of ``key`` (key, n) in one pass,
    with a sketch of ``counters`` items per task."""
    found = keys.agg(F.expr(f"approx_top_k(`{key}`, {top}, {counters})").alias("_top"))
    return found.select(F.inline("_top")).select(F.col("item").alias("key"), F.col("count").alias("n"))


def approx_top_error_devices(polls: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` devices with the most failed polls, estimated."""
    failed = polls.where(F.col("device_id").isNotNull() & F.col("error_code").isNotNull())
    return heavy_hitters(failed, "device_id", top).select(
        F.col("key").alias("device_id"), F.col("n").alias("error_polls_est")
    )


def approx_top_error_devices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_error_devices(read_table(spark, data_dir, "polls"))
