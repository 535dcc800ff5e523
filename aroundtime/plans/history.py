"""One timeline per device: when its app was polling and when its log said it
was offline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.operators.sequence import Running, running_window
from aroundtime.operators.temporal import asof_join
from aroundtime.plans.devices import device_sessions, offline_intervals
from aroundtime.plans.report import ANCHOR_COLUMNS, order_anchors
from aroundtime.sources.tables import read_table

FLAGS = ("polling", "offline")


def flag_spans(intervals: DataFrame) -> DataFrame:
    """Cut each device's time where one of its flags changes.

    ``intervals`` has device_id, flag (one of ``FLAGS``), begin (included) and
    end (excluded, NULL for ever); they may overlap or touch. The spans follow
    each other without gaps: device_id, from_time, to_time and a boolean per
    flag. Unless a device stays in a state for ever, its last span has no flag
    and no to_time: it begins where the timeline ends.
    """
    edges = F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"))
    )
    steps = (
        intervals.where("end IS NULL OR begin < end")
        .select("device_id", "flag", F.explode(edges).alias("_e"))
        .where("_e.at IS NOT NULL")
        .groupBy("device_id", F.col("_e.at").alias("from_time"))
        .agg(*[F.sum(F.when(F.col("flag") == f, F.col("_e.step")).otherwise(0)).alias(f"_{f}") for f in FLAGS])
    )
    open_now = running_window(
        steps, keys=["device_id"], time_col="from_time", specs=[Running(f"_n_{f}", "sum", F.col(f"_{f}")) for f in FLAGS]
    )
    changes = open_now.where(" OR ".join(f"(_n_{f} > 0) != (_n_{f} - _{f} > 0)" for f in FLAGS)).select(
        "device_id", "from_time", *[(F.col(f"_n_{f}") > 0).alias(f) for f in FLAGS]
    )
    spans = running_window(
        changes, keys=["device_id"], time_col="from_time", specs=[Running("_next", "prev", F.col("from_time"), reverse=True)]
    )
    return spans.select("device_id", "from_time", F.col("_next.v").alias("to_time"), *FLAGS)


def device_state_history(orders: DataFrame, polls: DataFrame, connectivity: DataFrame) -> DataFrame:
    """Each device's unbroken timeline of app sessions and offline intervals,
    with the number of orders dispatched to it in each span."""
    sessions = device_sessions(polls).select(
        "device_id", F.lit("polling").alias("flag"), F.col("session_start").alias("begin"), F.col("session_end").alias("end")
    )
    outages = offline_intervals(connectivity).select(
        "device_id", F.lit("offline").alias("flag"), F.col("offline_at").alias("begin"), F.col("online_at").alias("end")
    )
    spans = flag_spans(sessions.unionByName(outages))
    placed = asof_join(
        order_anchors(orders),
        spans,
        anchor_id="order_id",
        anchor_key="device_id",
        anchor_time="order_creation_time",
        event_key="device_id",
        event_time="from_time",
        direction="backward",
        values={"device_id": F.first("device_id")},
        match_null_keys=False,
    )
    counts = placed.groupBy(
        F.col("backward.device_id").alias("device_id"), F.col("backward.match_time").alias("from_time")
    ).agg(F.count(F.lit(1)).alias("orders"))
    lasting = spans.where(" OR ".join(["to_time IS NOT NULL", *FLAGS]))
    return lasting.join(counts, ["device_id", "from_time"], "left").select(
        "device_id", "from_time", "to_time", *FLAGS, F.coalesce("orders", F.lit(0)).cast("long").alias("orders")
    )


def device_state_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline of every device."""
    return device_state_history(
        read_table(spark, data_dir, "dispatches", ANCHOR_COLUMNS),
        read_table(spark, data_dir, "polls"),
        read_table(spark, data_dir, "connectivity_log"),
    )
