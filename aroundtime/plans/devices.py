"""Device-level analytics over the poll and connectivity logs.

Per-device sequences (gaps, sessions, bursts, transitions, offline intervals)
use ``operators.sequence.running_window``, which partitions by (device, day)
and carries history across days, so a device that polls around the clock is
spread over many tasks instead of one. Plain counts are grouped aggregations
with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aroundtime.functions.labels import KNOWN_ERROR_CODES, OFFLINE, ONLINE
from aroundtime.functions.timecols import floor_time, micros_between, minutes_between
from aroundtime.operators.relational import top_per_group
from aroundtime.operators.sequence import Running, running_window, trailing_count_halo
from aroundtime.sources.tables import read_table

SESSION_GAP_US = 10 * 60 * 1_000_000


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "polls")


def _located(df: DataFrame) -> DataFrame:
    """Rows with both a device and a time."""
    return df.where(F.col("device_id").isNotNull() & F.col("creation_time").isNotNull())


def poll_status_hourly(polls: DataFrame) -> DataFrame:
    """Polls and distinct devices per hour and status code."""
    return (
        polls.where(F.col("creation_time").isNotNull())
        .groupBy(floor_time("creation_time", 3600).alias("hour"), "status_code")
        .agg(F.count(F.lit(1)).alias("polls"), F.count_distinct("device_id").alias("devices"))
    )


def poll_status_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_status_hourly(_polls(spark, data_dir))


def device_daily_error_pivot(polls: DataFrame) -> DataFrame:
    """Polls per device and day, split into fixed error-code columns."""
    err = F.col("error_code")
    return (
        _located(polls)
        .groupBy("device_id", F.to_date("creation_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count_if(err.isNull()).alias("without_err"),
            *[F.count_if(err == F.lit(code)).alias(code.lower()) for code in KNOWN_ERROR_CODES],
            F.count_if(err.isNotNull() & ~err.isin(*KNOWN_ERROR_CODES)).alias("other_error"),
        )
    )


def device_daily_error_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_daily_error_pivot(_polls(spark, data_dir))


def distinct_poll_times(polls: DataFrame) -> DataFrame:
    """One row per (device, poll time): rows and error rows at that time."""
    return (
        _located(polls)
        .groupBy("device_id", "creation_time")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("error_code").alias("n_err"),
        )
    )


def poll_time_gaps(polls: DataFrame) -> DataFrame:
    """Distinct poll times per device with ``gap_us`` to the previous one."""
    times = distinct_poll_times(polls)
    with_prev = running_window(
        times,
        keys=["device_id"],
        time_col="creation_time",
        specs=[Running("_prev", "prev", F.col("creation_time"))],
    )
    return with_prev.withColumn("gap_us", micros_between("_prev.v", "creation_time")).drop("_prev")


def device_poll_gap_stats(polls: DataFrame) -> DataFrame:
    """Per device: rows, distinct times, first/last poll, largest and mean gap."""
    gaps = poll_time_gaps(polls)
    agg = gaps.groupBy("device_id").agg(
        F.sum("n").cast("long").alias("polls"),
        F.count(F.lit(1)).alias("distinct_times"),
        F.min("creation_time").alias("first_poll"),
        F.max("creation_time").alias("last_poll"),
        (F.max("gap_us").cast("double") / F.lit(1_000_000.0)).alias("max_gap_seconds"),
    )
    span = micros_between("first_poll", "last_poll").cast("double") / F.lit(1_000_000.0)
    return agg.withColumn(
        "mean_gap_seconds",
        F.when(F.col("distinct_times") > 1, span / (F.col("distinct_times") - 1)),
    )


def device_poll_gap_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_poll_gap_stats(_polls(spark, data_dir))


def sessions_from_times(times: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Sessions over per-device times (columns device_id, creation_time, n,
    n_err; a time may stand in several rows): cut where consecutive times are more than
    ``gap_us`` apart."""
    with_prev = running_window(
        times,
        keys=["device_id"],
        time_col="creation_time",
        specs=[Running("_prev", "prev", F.col("creation_time"))],
        keep_bucket=True,
    )
    starts = with_prev.withColumn(
        "_start",
        F.when(
            F.col("_prev").isNull()
            | (micros_between("_prev.v", "creation_time") > F.lit(gap_us)),
            F.col("creation_time"),
        ),
    ).drop("_prev")
    # The rows of each hour are joined into parts of sessions first. A part that
    # doesn't begin in its hour belongs to the latest session begun before.
    hour = Window.partitionBy("device_id", "_rw_b").orderBy("creation_time")
    parts = starts.withColumn("_start", F.max("_start").over(hour)).groupBy("device_id", "_rw_b", "_start").agg(
        F.max("creation_time").alias("session_end"), F.sum("n").alias("polls"), F.sum("n_err").alias("error_polls")
    )
    device = Window.partitionBy("device_id").orderBy("_rw_b", F.col("_start").asc_nulls_first())
    return parts.withColumn("session_start", F.max("_start").over(device)).groupBy("device_id", "session_start").agg(
        F.max("session_end").alias("session_end"),
        F.sum("polls").cast("long").alias("polls"),
        F.sum("error_polls").cast("long").alias("error_polls"),
    )


def device_sessions(polls: DataFrame) -> DataFrame:
    """App sessions per device, split by more than ten minutes of silence."""
    failed = F.col("error_code").isNotNull().cast("int")
    return sessions_from_times(_located(polls).select("device_id", "creation_time", F.lit(1).alias("n"), failed.alias("n_err")))


def device_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_sessions(_polls(spark, data_dir))


def error_bursts(polls: DataFrame, min_length: int = 3) -> DataFrame:
    """Maximal runs of consecutive failed polls (rows ordered by time, seq;
    exact copies once) of at least ``min_length`` rows."""
    rows = _located(polls).dropDuplicates()
    ok = F.col("error_code").isNull().cast("long")
    numbered = running_window(
        rows,
        keys=["device_id"],
        time_col="creation_time",
        tiebreak=["seq"],
        specs=[Running("_ok_so_far", "sum", ok)],
    )
    return (
        numbered.where(F.col("error_code").isNotNull())
        .groupBy("device_id", "_ok_so_far")
        .agg(
            F.min("creation_time").alias("burst_start"),
            F.max("creation_time").alias("burst_end"),
            F.count(F.lit(1)).alias("polls"),
            F.array_sort(F.collect_set("error_code")).alias("codes"),
        )
        .where(F.col("polls") >= min_length)
        .drop("_ok_so_far")
    )


def error_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_bursts(_polls(spark, data_dir))


def offline_intervals(connectivity: DataFrame) -> DataFrame:
    """Offline intervals per device from the canonical ONLINE/OFFLINE rows."""
    rows = _located(connectivity).where(F.col("status").isin(ONLINE, OFFLINE))
    with_prev = running_window(
        rows,
        keys=["device_id"],
        time_col="creation_time",
        tiebreak=["seq"],
        specs=[Running("_prev", "prev", F.col("status"))],
        keep_bucket=True,
    )
    with_next = running_window(
        with_prev,
        keys=["device_id"],
        time_col="creation_time",
        tiebreak=["seq"],
        specs=[
            Running(
                "online_at",
                "min",
                F.when(F.col("status") == ONLINE, F.col("creation_time")),
            )
        ],
        reverse=True,
    )
    starts = with_next.where(
        (F.col("status") == OFFLINE) & (F.col("_prev").isNull() | (F.col("_prev.v") == ONLINE))
    )
    return starts.select(
        "device_id",
        F.col("creation_time").alias("offline_at"),
        "online_at",
        minutes_between("creation_time", "online_at").alias("minutes"),
    )


def offline_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return offline_intervals(read_table(spark, data_dir, "connectivity_log"))


def device_daily_offline_time(connectivity: DataFrame) -> DataFrame:
    """Offline minutes per device and calendar day, from closed intervals
    split at midnight."""
    closed = offline_intervals(connectivity).where(F.col("online_at").isNotNull())
    days = closed.withColumn(
        "day", F.explode(F.sequence(F.to_date("offline_at"), F.to_date("online_at")))
    )
    day_start = F.col("day").cast("timestamp_ntz")
    next_day = F.date_add("day", 1).cast("timestamp_ntz")
    lo = F.greatest(F.col("offline_at"), day_start)
    hi = F.least(F.col("online_at"), next_day)
    part = days.withColumn("_us", micros_between(lo, hi)).where(F.col("_us") > 0)
    return part.groupBy("device_id", "day").agg(
        (F.sum("_us").cast("double") / F.lit(60_000_000.0)).alias("offline_minutes"),
        F.count(F.lit(1)).alias("intervals"),
    )


def device_daily_offline_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_daily_offline_time(read_table(spark, data_dir, "connectivity_log"))


def connectivity_transitions(connectivity: DataFrame) -> DataFrame:
    """Counts of consecutive (from_status, to_status) per device."""
    rows = _located(connectivity).dropDuplicates()
    with_prev = running_window(
        rows,
        keys=["device_id"],
        time_col="creation_time",
        tiebreak=["seq"],
        specs=[Running("_prev", "prev", F.col("status"))],
    )
    return (
        with_prev.where(F.col("_prev").isNotNull())
        .groupBy("device_id", F.col("_prev.v").alias("from_status"), F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def connectivity_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return connectivity_transitions(read_table(spark, data_dir, "connectivity_log"))


def rolling_error_rate(polls: DataFrame, span_seconds: int = 600) -> DataFrame:
    """For every poll, the device's polls and errors in [t - span, t]."""
    counted = trailing_count_halo(
        _located(polls).select("seq", "device_id", "creation_time", "error_code"),
        keys=["device_id"],
        time_col="creation_time",
        span_seconds=span_seconds,
        counts={
            "polls_10m": F.lit(1).cast("long"),
            "errors_10m": F.col("error_code").isNotNull().cast("long"),
        },
    )
    return counted.select(
        "seq",
        "device_id",
        "creation_time",
        "polls_10m",
        "errors_10m",
        (F.col("errors_10m") / F.col("polls_10m")).alias("error_rate"),
    )


def rolling_error_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_error_rate(_polls(spark, data_dir))


def hourly_active_devices(polls: DataFrame) -> DataFrame:
    """Distinct polling devices per hour, and those with an error."""
    return (
        _located(polls)
        .groupBy(floor_time("creation_time", 3600).alias("hour"))
        .agg(
            F.count_distinct("device_id").alias("devices"),
            F.count_distinct(F.when(F.col("error_code").isNotNull(), F.col("device_id"))).alias(
                "error_devices"
            ),
        )
    )


def hourly_active_devices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_active_devices(_polls(spark, data_dir))


def device_activity_summary(
    dispatches: DataFrame, polls: DataFrame, connectivity: DataFrame
) -> DataFrame:
    """One profile row per device id seen in any of the three tables."""
    o = (
        dispatches.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    p = (
        polls.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count("error_code").alias("error_polls"),
            F.min("creation_time").alias("first_poll"),
            F.max("creation_time").alias("last_poll"),
        )
    )
    order_key = F.when(
        F.col("creation_time").isNotNull(), F.struct(F.col("creation_time"), (-F.col("seq")).alias("s"))
    )
    c = (
        connectivity.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("status_rows"),
            F.max_by(F.struct("status"), order_key).alias("_last"),
        )
    )
    j = o.join(p, "device_id", "full").join(c, "device_id", "full")
    return j.select(
        "device_id",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("polls", F.lit(0)).cast("long").alias("polls"),
        F.coalesce("error_polls", F.lit(0)).cast("long").alias("error_polls"),
        "first_poll",
        "last_poll",
        F.coalesce("status_rows", F.lit(0)).cast("long").alias("status_rows"),
        F.col("_last.status").alias("last_status"),
    )


def device_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_activity_summary(
        read_table(spark, data_dir, "dispatches"),
        _polls(spark, data_dir),
        read_table(spark, data_dir, "connectivity_log"),
    )


def top_error_devices(polls: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k devices with the most failed polls."""
    per_day = (
        _located(polls)
        .groupBy(F.to_date("creation_time").alias("day"), "device_id")
        .agg(F.count("error_code").alias("error_polls"), F.count(F.lit(1)).alias("polls"))
        .where(F.col("error_polls") > 0)
    )
    ranked = top_per_group(
        per_day,
        by=["day"],
        order=[F.col("error_polls").desc(), F.col("device_id").asc()],
        k=k,
        rank_col="rank",
    )
    return ranked.select("day", F.col("rank").cast("int"), "device_id", "error_polls", "polls")


def top_error_devices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_error_devices(_polls(spark, data_dir))


def device_status_flapping(connectivity: DataFrame, more_than: int = 3) -> DataFrame:
    """Hours in which a device's status had changed more than ``more_than``
    times within the last 60 minutes."""
    rows = _located(connectivity).where(F.col("status").isin(ONLINE, OFFLINE))
    changes = running_window(
        rows.select("device_id", "creation_time", "seq", "status"),
        keys=["device_id"],
        time_col="creation_time",
        tiebreak=["seq"],
        specs=[Running("_prev", "prev", F.col("status"))],
    ).where(F.col("_prev.v") != F.col("status"))
    counted = trailing_count_halo(
        changes, ["device_id"], "creation_time", 3600, {"_changes": F.lit(1)}, bucket_seconds=4 * 3600
    )
    return (
        counted.where(F.col("_changes") > more_than)
        .groupBy("device_id", floor_time("creation_time", 3600).alias("hour"))
        .agg(F.max("_changes").alias("max_changes"), F.min("creation_time").alias("first_at"))
    )


def device_status_flapping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_status_flapping(read_table(spark, data_dir, "connectivity_log"))


def polls_during_offline(polls: DataFrame, connectivity: DataFrame) -> DataFrame:
    """Per offline interval, the polls that the device made all the same.

    A device's intervals do not overlap, so each poll belongs at most to the
    last one that began before it, which a running maximum finds.
    """
    intervals = (
        offline_intervals(connectivity)
        .where("online_at is null or online_at > offline_at")
        .select("device_id", "offline_at", "online_at")
    )
    answered = F.col("status_code").isNotNull() & (F.col("status_code") != 0)
    times = _located(polls).groupBy("device_id", "creation_time").agg(
        F.count(F.lit(1)).alias("polls"), F.count_if(answered).alias("answered")
    )
    starts = intervals.select(
        "device_id",
        F.col("offline_at").alias("creation_time"),
        F.struct("offline_at", "online_at").alias("_interval"),
    )
    placed = running_window(
        times.withColumn("_start", F.lit(0)).unionByName(
            starts.withColumn("_start", F.lit(1)), allowMissingColumns=True
        ),
        keys=["device_id"],
        time_col="creation_time",
        peers=["_start"],  # a poll at the very start is not inside
        specs=[Running("_in", "max", F.col("_interval"))],
    )
    inside = placed.where(
        "_start = 0 and _in is not null and (_in.online_at is null or creation_time < _in.online_at)"
    )
    counts = inside.groupBy("device_id", F.col("_in.offline_at").alias("offline_at")).agg(
        F.sum("polls").alias("polls"),
        F.sum("answered").alias("answered"),
        F.max(F.when(F.col("answered") > 0, F.col("creation_time"))).alias("last_answered_at"),
    )
    return intervals.join(counts, ["device_id", "offline_at"], "left").select(
        "device_id",
        "offline_at",
        "online_at",
        F.coalesce("polls", F.lit(0)).cast("long").alias("polls"),
        F.coalesce("answered", F.lit(0)).cast("long").alias("answered"),
        "last_answered_at",
    )


def polls_during_offline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls_during_offline(_polls(spark, data_dir), read_table(spark, data_dir, "connectivity_log"))
