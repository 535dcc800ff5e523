"""Groups of devices that go offline together: a co-occurrence graph and its
connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.functions.labels import OFFLINE
from aroundtime.functions.timecols import floor_time
from aroundtime.operators.components import connected_components
from aroundtime.sources.tables import read_table

MIN_SHARED_MINUTES = 3


def offline_minutes(connectivity: DataFrame) -> DataFrame:
    """Distinct (device, minute) with an OFFLINE row."""
    return (
        connectivity.where(
            F.col("device_id").isNotNull()
            & F.col("creation_time").isNotNull()
            & (F.col("status") == OFFLINE)
        )
        .select("device_id", floor_time("creation_time", 60).alias("minute"))
        .distinct()
    )


# Devices with at most this many OFFLINE minutes are linked through the
# minute subsets they share; busier devices are paired minute by minute.
SUBSET_DEVICE_LIMIT = 40


def _subsets_expr(arr: str, n: str, t: int) -> str:
    """SQL for all t-element subsets (as arrays, in order) of array ``arr``
    of length ``n`` (n >= t)."""
    idx = [f"i{k}" for k in range(t)]
    body = "array(" + ", ".join(f"{arr}[{i}]" for i in idx) + ")"
    for level in reversed(range(t)):
        start = "0" if level == 0 else f"{idx[level - 1]} + 1"
        seq = f"sequence({start}, {n} - {t - level})"
        body = f"transform({seq}, {idx[level]} -> {body})"
        if level < t - 1:
            body = body.replace(f"transform({seq}", f"flatten(transform({seq}", 1) + ")"
    return body


def co_outage_links(
    connectivity: DataFrame,
    min_shared: int = MIN_SHARED_MINUTES,
    subset_limit: int = SUBSET_DEVICE_LIMIT,
) -> DataFrame:
    """Edges (src, dst) whose connected components are those of the graph
    linking devices that share at least ``min_shared`` OFFLINE minutes.

    A shared outage puts many devices in one minute, so pairing all devices
    minute by minute would be quadratic in the size of the outage. Instead:

    * Two devices share ``min_shared`` minutes exactly when some
      ``min_shared``-subset of minutes belongs to both. Each device with at
      most ``subset_limit`` minutes lists its subsets; all devices holding a
      subset are linked to the smallest of them (a star, linear in the group
      instead of quadratic).
    * Devices with more minutes are few (they hold many rows each); they are
      paired minute by minute with every device, and kept pairs need
      ``min_shared`` shared minutes.

    The edge set is smaller than the link graph but has the same components,
    and every linked device appears in it.
    """
    events = offline_minutes(connectivity)
    per_device = events.groupBy("device_id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= min_shared
    )
    kept = events.join(per_device, "device_id")
    small = (
        kept.where(F.col("_n") <= subset_limit)
        .groupBy("device_id")
        .agg(F.sort_array(F.collect_list("minute")).alias("_m"))
        .select("device_id", F.explode(F.expr(_subsets_expr("_m", "size(_m)", min_shared))).alias("_s"))
    )
    roots = (
        small.groupBy("_s")
        .agg(F.min("device_id").alias("dst"), F.count(F.lit(1)).alias("_g"))
        .where(F.col("_g") >= 2)
    )
    stars = small.join(roots, "_s").where(F.col("device_id") != F.col("dst")).select(
        F.col("device_id").alias("src"), "dst"
    )
    busy = kept.where(F.col("_n") > subset_limit).select(F.col("device_id").alias("src"), "minute")
    others = kept.select(F.col("device_id").alias("dst"), "minute")
    paired = (
        busy.join(others, "minute")
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("_shared"))
        .where(F.col("_shared") >= min_shared)
        .select("src", "dst")
    )
    return stars.unionByName(paired)


def co_outage_groups(connectivity: DataFrame, min_shared: int = MIN_SHARED_MINUTES) -> DataFrame:
    """Devices linked by shared OFFLINE minutes, with their component: the
    smallest device id of the component and its number of devices."""
    labels = connected_components(co_outage_links(connectivity, min_shared))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("device_id"), F.col("label").alias("group_id"), "group_size"
    )


def co_outage_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_outage_groups(read_table(spark, data_dir, "connectivity_log"))
