"""Order-level views of device connectivity, beyond the main report.

Each job reads the tables by name and returns one DataFrame. Orders are the
distinct order_id values of ``dispatches``; device ids match exactly, with a
missing id matching other missing ids, as in the report.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aroundtime.functions.labels import OFFLINE, UNKNOWN_STATUS
from aroundtime.functions.timecols import floor_time, micros_between, minutes_between, shift_micros
from aroundtime.operators.keys import key_equal, with_key
from aroundtime.operators.relational import equi_join
from aroundtime.operators.temporal import MINUTE_US, asof_join, window_edge_counts
from aroundtime.plans.report import (
    ANCHOR_COLUMNS,
    DEFAULT_WINDOWS,
    distinct_orders,
    latest_status,
    nearest_polls,
    order_anchors,
    order_poll_pairs,
    pivot_entries,
    status_runs,
    window_code_counts,
)
from aroundtime.sources.tables import read_table

HOUR_US = 60 * MINUTE_US

# Windows of window_poll_counts_custom when none are given.
CUSTOM_WINDOWS: dict[str, tuple[int, int]] = {
    "15m_before": (-15 * MINUTE_US, 0),
    "15m_after": (0, 15 * MINUTE_US),
    "24h_before": (-24 * HOUR_US, 0),
}


def _anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_anchors(read_table(spark, data_dir, "dispatches", ANCHOR_COLUMNS))


def latest_connectivity_change(anchors: DataFrame, connectivity: DataFrame) -> DataFrame:
    """Status at order time and when the device changed to it (repeats of the
    same status do not count as changes)."""
    latest = latest_status(anchors, status_runs(connectivity))
    return anchors.select("order_id").join(latest, "order_id", "left").select(
        "order_id",
        F.coalesce(F.col("status"), F.lit(UNKNOWN_STATUS)).alias("connectivity_status"),
        F.col("run_start").alias("changed_at"),
    )


def latest_connectivity_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_connectivity_change(
        _anchors(spark, data_dir), read_table(spark, data_dir, "connectivity_log")
    )


def next_connectivity_after_order(anchors: DataFrame, connectivity: DataFrame) -> DataFrame:
    """First status row at or after each order, and the minutes until it."""
    nxt = latest_status(anchors, connectivity, direction="forward")
    return anchors.join(nxt, "order_id", "left").select(
        "order_id",
        F.col("status_time").alias("next_status_time"),
        F.col("status").alias("next_status"),
        minutes_between("order_creation_time", "status_time").alias("minutes_to_next"),
    )


def next_connectivity_after_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_connectivity_after_order(
        _anchors(spark, data_dir), read_table(spark, data_dir, "connectivity_log")
    )


def order_poll_window_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with every poll of its device from 1 h before to 3 min after."""
    anchors = _anchors(spark, data_dir)
    polls = read_table(spark, data_dir, "polls")
    pairs = order_poll_pairs(anchors, polls, -60 * MINUTE_US, 3 * MINUTE_US)
    return pairs.select(
        "order_id",
        "seq",
        "creation_time",
        "status_code",
        "error_code",
        (F.col("_offset_us").cast("double") / F.lit(60_000_000.0)).alias("offset_minutes"),
    )


def order_poll_pairs_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with every poll of its device, whatever the times; orders
    without polls keep one row with NULL poll columns.

    This is the all-pairs intermediate of a job that joins orders to whole
    device histories. Its size is the sum over devices of orders x polls, and
    the join deals these pairs evenly over its tasks.
    """
    anchors = _anchors(spark, data_dir)
    polls = read_table(spark, data_dir, "polls").select(
        F.col("device_id").alias("_p_device"), "seq", "creation_time", "status_code", "error_code"
    )
    joined = equi_join(anchors, polls, "device_id", "_p_device", how="left")
    return joined.select(
        "order_id",
        "device_id",
        "order_creation_time",
        "seq",
        "creation_time",
        "status_code",
        "error_code",
        minutes_between("order_creation_time", "creation_time").alias("offset_minutes"),
    )


def window_poll_counts_custom(
    anchors: DataFrame, polls: DataFrame, windows: Mapping[str, tuple[int, int]] = CUSTOM_WINDOWS
) -> DataFrame:
    """Polls per order in any closed windows [lo, hi] (microsecond offsets).

    Counted from running counts at the window edges, so a day-long window costs
    no more than a minute-long one.
    """
    counts = window_edge_counts(
        anchors,
        polls.select(F.col("device_id").alias("_p_device"), "creation_time"),
        anchor_id="order_id",
        anchor_key="device_id",
        anchor_time="order_creation_time",
        event_key="_p_device",
        event_time="creation_time",
        windows=windows,
    )
    return anchors.select("order_id").join(counts, "order_id", "left").select(
        "order_id",
        *[F.coalesce(F.col(w), F.lit(0)).cast("long").alias(f"polls_{w}") for w in windows],
    )


def window_poll_counts_custom_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_poll_counts_custom(_anchors(spark, data_dir), read_table(spark, data_dir, "polls"))


def _order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = distinct_orders(
        read_table(spark, data_dir, "dispatches", [*ANCHOR_COLUMNS, "outcome"])
    )
    latest = latest_status(order_anchors(orders), read_table(spark, data_dir, "connectivity_log"))
    return orders.join(latest, "order_id", "left").withColumn(
        "connectivity_status", F.coalesce(F.col("status"), F.lit(UNKNOWN_STATUS))
    )


def orders_by_connectivity_outcome_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per (connectivity status at order time, outcome)."""
    return (
        _order_status(spark, data_dir)
        .groupBy("connectivity_status", "outcome")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def _poll_band(n):
    return (
        F.when(n == 0, "0")
        .when(n <= 2, "1-2")
        .when(n <= 9, "3-9")
        .otherwise("10+")
    )


def outcome_by_poll_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed-order rate by the number of polls in the 3 minutes before."""
    orders = distinct_orders(read_table(spark, data_dir, "dispatches", [*ANCHOR_COLUMNS, "outcome"]))
    polls = read_table(spark, data_dir, "polls")
    counts = window_poll_counts_custom(
        order_anchors(orders), polls, {"3m_before": DEFAULT_WINDOWS["3m_before"]}
    )
    per_order = orders.join(counts, "order_id", "left").withColumn(
        "band", _poll_band(F.col("polls_3m_before"))
    )
    agg = per_order.groupBy("band").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count("outcome").alias("labeled"),
        F.count_if(F.col("outcome") == "MISSED").alias("missed"),
    )
    return agg.withColumn(
        "missed_rate",
        F.when(F.col("labeled") > 0, F.col("missed") / F.col("labeled")),
    )


def orders_per_device_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per device and hour, with the first and last order time."""
    d = read_table(spark, data_dir, "dispatches", ANCHOR_COLUMNS).where(
        F.col("device_id").isNotNull() & F.col("order_creation_time").isNotNull()
    )
    return d.groupBy("device_id", floor_time("order_creation_time", 3600).alias("hour")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_creation_time").alias("first_order_at"),
        F.max("order_creation_time").alias("last_order_at"),
    )


def report_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day of the order time: orders, orders without a previous
    poll, unknown and OFFLINE statuses, and mean window counts."""
    anchors = _anchors(spark, data_dir)
    polls = read_table(spark, data_dir, "polls")
    connectivity = read_table(spark, data_dir, "connectivity_log")
    lo, hi = -60 * MINUTE_US, 3 * MINUTE_US
    counts = order_poll_pairs(anchors, polls, lo, hi).groupBy("order_id").agg(
        *[
            F.count_if(F.col("_offset_us").between(wlo, whi)).alias(f"polls_{w}")
            for w, (wlo, whi) in DEFAULT_WINDOWS.items()
        ]
    )
    near = nearest_polls(anchors, polls).select("order_id", "prev_poll_time")
    latest = latest_status(anchors, connectivity).select("order_id", "status")
    per_order = (
        anchors.join(counts, "order_id", "left")
        .join(near, "order_id", "left")
        .join(latest, "order_id", "left")
        .withColumn("connectivity_status", F.coalesce(F.col("status"), F.lit(UNKNOWN_STATUS)))
    )
    return per_order.groupBy(F.to_date("order_creation_time").alias("day")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_if(F.col("prev_poll_time").isNull()).alias("no_prev_poll"),
        F.count_if(F.col("connectivity_status") == UNKNOWN_STATUS).alias("unknown_status"),
        F.count_if(F.col("connectivity_status") == OFFLINE).alias("offline"),
        *[
            F.avg(F.coalesce(F.col(f"polls_{w}"), F.lit(0))).alias(f"avg_polls_{w}")
            for w in DEFAULT_WINDOWS
        ],
    )


def order_offline_within_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose device logged OFFLINE within one hour after the order.

    The first OFFLINE row at or after the order is an as-of lookup; the flag
    is whether it falls within the hour, so no window join is needed.
    """
    anchors = _anchors(spark, data_dir)
    offline = read_table(spark, data_dir, "connectivity_log").where(F.col("status") == OFFLINE)
    first = asof_join(
        anchors,
        offline.select(F.col("device_id").alias("_c_device"), "creation_time"),
        anchor_id="order_id",
        anchor_key="device_id",
        anchor_time="order_creation_time",
        event_key="_c_device",
        event_time="creation_time",
        direction="forward",
    )
    joined = anchors.join(first.select("order_id", F.col("forward.match_time").alias("_first")), "order_id", "left")
    within = F.col("_first").isNotNull() & (
        micros_between("order_creation_time", "_first") <= F.lit(HOUR_US)
    )
    return joined.select(
        "order_id",
        F.coalesce(within, F.lit(False)).alias("went_offline"),
        F.when(within, F.col("_first")).alias("first_offline_at"),
    )


def orders_dispatched_blind_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with no poll from 1 h before to 3 min after, on a device that
    polls at some other time.

    No poll lies in [t - 60 min, t + 3 min] exactly when the previous poll is
    before t - 60 min and the next after t + 3 min, so the two as-of lookups
    decide it without counting.
    """
    anchors = _anchors(spark, data_dir)
    near = nearest_polls(anchors, read_table(spark, data_dir, "polls"))
    j = anchors.join(near, "order_id", "inner")
    prev_ok = F.col("prev_poll_time").isNull() | (
        F.col("prev_poll_time") < shift_micros("order_creation_time", -HOUR_US)
    )
    next_ok = F.col("next_poll_time").isNull() | (
        F.col("next_poll_time") > shift_micros("order_creation_time", 3 * MINUTE_US)
    )
    some = F.col("prev_poll_time").isNotNull() | F.col("next_poll_time").isNotNull()
    return j.where(prev_ok & next_ok & some).select(
        "order_id",
        "device_id",
        "prev_poll_time",
        "next_poll_time",
        minutes_between("prev_poll_time", "next_poll_time").alias("silence_minutes"),
    )


def tied_nearest_polls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose previous or next poll time is shared by several poll rows."""
    anchors = _anchors(spark, data_dir)
    near = nearest_polls(anchors, read_table(spark, data_dir, "polls"), ties=True)
    return near.where((F.col("prev_ties") > 1) | (F.col("next_ties") > 1)).select(
        "order_id",
        "prev_poll_time",
        "prev_ties",
        "next_poll_time",
        "next_ties",
        (F.greatest("prev_ties", F.lit(1)) * F.greatest("next_ties", F.lit(1))).cast("long").alias("report_rows"),
    )


def tied_latest_connectivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose latest status time is shared by several status rows."""
    anchors = _anchors(spark, data_dir)
    latest = latest_status(anchors, read_table(spark, data_dir, "connectivity_log"))
    return latest.where(F.col("tied_rows") > 1).select(
        "order_id",
        F.col("status_time").alias("connectivity_time"),
        F.col("tied_rows").cast("long").alias("tied_rows"),
        F.col("distinct_statuses").cast("long").alias("distinct_statuses"),
        F.col("status").alias("chosen_status"),
    )


def orders_without_device_polls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose device never polls, and whether it logs any status."""
    anchors = with_key(_anchors(spark, data_dir), "device_id", "_o")
    poll_devices = with_key(
        read_table(spark, data_dir, "polls", ["device_id"]).distinct(), "device_id", "_p"
    ).drop("device_id")
    status_devices = with_key(
        read_table(spark, data_dir, "connectivity_log", ["device_id"]).distinct(), "device_id", "_s"
    ).drop("device_id")
    silent = anchors.join(poll_devices, key_equal("_o", "_p"), "left_anti")
    flagged = silent.join(status_devices, key_equal("_o", "_s"), "left")
    return flagged.select(
        "order_id",
        "device_id",
        "order_creation_time",
        F.col("_s_k").isNotNull().alias("has_status"),
    )


def report_column_stability(
    anchors: DataFrame, polls: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """The report's map keys on each day from ``first`` to ``last`` (both
    included; by default all days), with the earliest of these days on which
    each key occurs."""
    day = F.to_date("order_creation_time")
    if first is not None:
        anchors = anchors.where(day >= F.lit(first))
    if last is not None:
        anchors = anchors.where(day <= F.lit(last))
    key = ["window", "family", "value"]
    counts = window_code_counts(anchors, polls, per=day.alias("day"))
    daily = (
        pivot_entries(counts, list(DEFAULT_WINDOWS), per="day")
        .groupBy("day", *key)
        .agg(F.sum("n").cast("long").alias("pairs"))
    )
    return daily.withColumn("first_day", F.min("day").over(Window.partitionBy(*key))).select(
        "day",
        *key,
        F.concat_ws("_", "family", "window", "value").alias("column_name"),
        "pairs",
        "first_day",
        (F.col("day") == F.col("first_day")).alias("is_new"),
    )


def report_column_stability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_column_stability(_anchors(spark, data_dir), read_table(spark, data_dir, "polls"))


def order_poll_lag_profile(dispatches: DataFrame, polls: DataFrame) -> DataFrame:
    """Per channel, how long its orders wait for the next poll of their device.

    The percentiles are exact. Lags are counted per value and per second;
    the counts per second tell in which second each percentile lies, and only
    the lags of that second are put in order.
    """
    orders = dispatches.select(*ANCHOR_COLUMNS, "channel").distinct()
    nearest = nearest_polls(orders, polls).select("order_id", "next_poll_time")
    lags = with_key(orders.join(nearest, "order_id", "left"), "channel", "_c").withColumn(
        "_lag", micros_between("order_creation_time", "next_poll_time")
    )
    channel = ["_c_k", "_c_kn"]
    second = F.floor(F.col("_lag") / F.lit(1_000_000))
    values = lags.where("_lag is not null").groupBy(*channel, second.alias("_s"), "_lag").agg(
        F.count(F.lit(1)).alias("_n")
    )

    whole = Window.partitionBy(*channel)
    seconds = values.groupBy(*channel, "_s").agg(F.sum("_n").alias("_in")).withColumns(
        {
            "_upto": F.sum("_in").over(whole.orderBy("_s")),
            "_all": F.sum("_in").over(whole),
            "_percent": F.array(*[F.lit(p) for p in (50, 90, 99)]),
        }
    )
    wanted = (
        seconds.withColumn("_percent", F.explode("_percent"))
        .withColumn("_place", F.expr("(_percent * _all + 99) div 100 - (_upto - _in)"))
        .where("_place between 1 and _in")
        .select(*channel, "_s", "_percent", "_place")
    )
    in_second = Window.partitionBy(*channel, "_s", "_percent").orderBy("_lag")
    percentiles = (
        values.join(wanted, [*channel, "_s"])
        .withColumn("_upto", F.sum("_n").over(in_second))
        .where("_upto >= _place")
        .groupBy(*channel)
        .agg(
            *[
                (F.min(F.when(F.col("_percent") == p, F.col("_lag"))) / F.lit(1e6)).alias(f"p{p}_seconds")
                for p in (50, 90, 99)
            ]
        )
    )
    totals = lags.groupBy(*channel).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("_lag").alias("followed"),
        F.count_if(F.col("_lag") <= 3 * MINUTE_US).alias("within_3m"),
        (F.min("_lag") / F.lit(1e6)).alias("min_seconds"),
        (F.max("_lag") / F.lit(1e6)).alias("max_seconds"),
    )
    return totals.join(percentiles, channel, "left").select(
        F.when(~F.col("_c_kn"), F.col("_c_k")).alias("channel"),
        "orders",
        "followed",
        "within_3m",
        "min_seconds",
        "p50_seconds",
        "p90_seconds",
        "p99_seconds",
        "max_seconds",
    )


def order_poll_lag_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dispatches = read_table(spark, data_dir, "dispatches", [*ANCHOR_COLUMNS, "channel"])
    return order_poll_lag_profile(dispatches, read_table(spark, data_dir, "polls"))
