"""How long orders wait for their device, and why: failed polls and offline time
between dispatch and acknowledgement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.functions.timecols import epoch_micros, from_epoch_micros, seconds_between
from aroundtime.operators.keys import key_equal, with_key
from aroundtime.operators.sequence import Running, running_window
from aroundtime.plans.devices import offline_intervals
from aroundtime.plans.report import ANCHOR_COLUMNS, order_anchors
from aroundtime.sources.tables import read_table

# What adds up along a device's time: its polls, those that failed, and for
# offline time the intervals begun less those ended, and the same for their times.
SUMS = ("polls", "failed", "open", "edge_us")


def first_acks(anchors: DataFrame, acks: DataFrame) -> DataFrame:
    """(order_id, delivered_at): the earliest acknowledgement of each order by
    its own device, not before the order and not after its own arrival."""
    sent = with_key(anchors, "device_id", "_o")
    got = with_key(acks.where("acked_at <= received_at"), "device_id", "_a").select(
        F.col("order_id").alias("_acked"), "acked_at", "_a_k", "_a_kn"
    )
    matched = (F.col("order_id") == F.col("_acked")) & key_equal("_o", "_a") & (F.col("order_creation_time") <= F.col("acked_at"))
    return sent.join(got, matched).groupBy("order_id").agg(F.min("acked_at").alias("delivered_at"))


def waiting_sums(waits: DataFrame, polls: DataFrame, outages: DataFrame) -> DataFrame:
    """Per row of ``waits`` (order_id, device_id, begin, end): polls_waiting,
    failed_waiting and offline_seconds from begin to end, both included.

    Waits last from seconds to days. Each looks up the running sums of its
    device at its two ends, so its length costs nothing. Offline time up to x is
    the sum of x - begin over the intervals begun less that of x - end over
    those ended.
    """
    made = with_key(polls.where("creation_time IS NOT NULL"), "device_id", "_w").select(
        "_w_k", "_w_kn", epoch_micros("creation_time").alias("x"), F.lit(1).alias("polls"), F.col("error_code").isNotNull().cast("int").alias("failed")
    )
    ends = F.explode(F.array(F.struct(F.col("offline_at").alias("at"), F.lit(1).alias("open")), F.struct(F.col("online_at").alias("at"), F.lit(-1).alias("open"))))
    turns = with_key(outages, "device_id", "_w").select("_w_k", "_w_kn", ends.alias("_e")).where("_e.at IS NOT NULL")
    turns = turns.select("_w_k", "_w_kn", epoch_micros("_e.at").alias("x"), "_e.open").withColumn("edge_us", F.col("x") * F.col("open"))
    events = (
        made.unionByName(turns, allowMissingColumns=True)
        .groupBy("_w_k", "_w_kn", "x")
        .agg(*[F.sum(c).alias(c) for c in SUMS])
        .withColumn("kind", F.lit(1))
    )
    # The first end comes before the events at its time, the last end after them.
    probes = F.explode(F.array(F.struct(F.col("begin").alias("at"), F.lit(0).alias("kind")), F.struct(F.col("end").alias("at"), F.lit(2).alias("kind"))))
    looked_up = with_key(waits, "device_id", "_w").select("order_id", "_w_k", "_w_kn", probes.alias("_p")).select(
        "order_id", "_w_k", "_w_kn", epoch_micros("_p.at").alias("x"), "_p.kind"
    )
    rows = events.unionByName(looked_up, allowMissingColumns=True).withColumn("at", from_epoch_micros("x"))
    running = running_window(
        rows,
        keys=["_w_k", "_w_kn"],
        time_col="at",
        peers=["kind"],
        specs=[Running(f"_{c}", "sum", F.coalesce(c, F.lit(0))) for c in SUMS],
    ).where("order_id IS NOT NULL")
    side = F.col("kind") - 1
    return running.groupBy("order_id").agg(
        F.sum(side * F.col("_polls")).alias("polls_waiting"),
        F.sum(side * F.col("_failed")).alias("failed_waiting"),
        (F.sum(side * (F.col("x") * F.col("_open") - F.col("_edge_us"))) / F.lit(1e6)).alias("offline_seconds"),
    )


def order_delivery_delay(orders: DataFrame, acks: DataFrame, polls: DataFrame, connectivity: DataFrame) -> DataFrame:
    """One row per order: when its device first acknowledged it, after how long,
    and the device's polls, failed polls and offline time until then. All NULL
    for orders that were never acknowledged."""
    anchors = order_anchors(orders)
    delivered = anchors.join(first_acks(anchors, acks), "order_id", "left")
    waits = delivered.where("delivered_at IS NOT NULL").select(
        "order_id", "device_id", F.col("order_creation_time").alias("begin"), F.col("delivered_at").alias("end")
    )
    return delivered.join(waiting_sums(waits, polls, offline_intervals(connectivity)), "order_id", "left").select(
        "order_id",
        "device_id",
        "delivered_at",
        seconds_between("order_creation_time", "delivered_at").alias("delay_seconds"),
        "polls_waiting",
        "failed_waiting",
        "offline_seconds",
    )


def order_delivery_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery delay of every order."""
    return order_delivery_delay(
        read_table(spark, data_dir, "dispatches", ANCHOR_COLUMNS),
        read_table(spark, data_dir, "dispatch_acks"),
        read_table(spark, data_dir, "polls"),
        read_table(spark, data_dir, "connectivity_log"),
    )
