"""Models over device and order features: clustering, a missed-order
classifier, an error forecast and anomaly scores.

Features are computed with DataFrame aggregations; model fitting uses Spark
MLlib (distributed k-means and logistic regression), so nothing but the
fitted parameters (a few centroids or coefficients) reaches the driver.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.config import stable
from aroundtime.functions.labels import KNOWN_ERROR_CODES, NO_ERROR_LABEL
from aroundtime.functions.timecols import floor_time, micros_between, minutes_between
from aroundtime.plans.devices import poll_time_gaps
from aroundtime.plans.report import distinct_orders, order_context_report
from aroundtime.sources.tables import load_dataset, read_table

log = logging.getLogger(__name__)

MIN_DEVICE_POLLS = 20
CLUSTERS = 8
SHARE_COLUMNS = ["share_ok", *[f"share_{c.lower()}" for c in KNOWN_ERROR_CODES], "share_other"]


def device_error_profiles(polls: DataFrame, min_polls: int = MIN_DEVICE_POLLS) -> DataFrame:
    """Per device with at least ``min_polls`` rows: shares of polls without an
    error, with each known error code and with any other code."""
    err = F.col("error_code")
    counts = (
        polls.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(err.isNull()).alias("share_ok"),
            *[F.count_if(err == F.lit(c)).alias(f"share_{c.lower()}") for c in KNOWN_ERROR_CODES],
            F.count_if(err.isNotNull() & ~err.isin(*KNOWN_ERROR_CODES)).alias("share_other"),
        )
        .where(F.col("_n") >= min_polls)
    )
    return counts.select(
        "device_id", *[(F.col(c) / F.col("_n")).alias(c) for c in SHARE_COLUMNS]
    )


def _sq_dist(centroid: list[float]):
    return sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(SHARE_COLUMNS, centroid))


def _assign(df: DataFrame, centroids: list[list[float]]) -> DataFrame:
    dists = F.array(*[_sq_dist(c) for c in centroids])
    best = F.array_min(dists)
    return df.withColumn("_d", dists).withColumn(
        "cluster", (F.array_position(F.col("_d"), best) - 1).cast("int")
    ).withColumn("distance", F.sqrt(best)).drop("_d")


def device_error_profile_clusters(
    polls: DataFrame, k: int = CLUSTERS, seed: int = 7
) -> DataFrame:
    """k-means over device error profiles, iterated to a fixed point.

    MLlib's k-means (k-means|| start) gives the first centroids; Lloyd rounds
    follow in the DataFrame API until the centroids, recomputed as the means
    of their devices, stop changing, so every device sits with its nearest
    mean. Empty clusters are dropped. Only k centroids reach the driver.
    """
    profiles = device_error_profiles(polls).cache()
    vec = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features").transform(profiles)
    n = profiles.count()
    if n == 0:
        return profiles.select("device_id", *SHARE_COLUMNS).withColumn("cluster", F.lit(None).cast("int")).withColumn(
            "distance", F.lit(None).cast("double")
        )
    model = KMeans(k=min(k, n), seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        assigned = _assign(profiles, centroids)
        means = (
            assigned.groupBy("cluster")
            .agg(*[F.avg(c).alias(c) for c in SHARE_COLUMNS])
            .orderBy("cluster")
            .collect()
        )
        new = [[float(r[c]) for c in SHARE_COLUMNS] for r in means]
        # Sums in another order differ in the last digits.
        if len(new) == len(centroids) and np.allclose(new, centroids, rtol=0, atol=1e-12):
            break
        centroids = new
    return _assign(profiles, centroids).select("device_id", *SHARE_COLUMNS, "cluster", "distance")


def device_error_profile_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_error_profile_clusters(read_table(spark, data_dir, "polls"))


STATUS_LEVELS = ["ONLINE", "OFFLINE", "UNKNOWN"]
MODEL_FEATURES = [
    "polls_3m_before",
    "polls_3m_after",
    "polls_1h_before",
    "error_share_1h",
    "log_minutes_since_poll",
    "no_prev_poll",
    "status_online",
    "status_offline",
    "status_unknown",
]


def order_features(report: DataFrame) -> DataFrame:
    """Model features per order from the order context report."""
    without = F.coalesce(F.col("error_counts").getItem(f"1h_before_{NO_ERROR_LABEL}"), F.lit(0))
    total = F.col("polls_1h_before")
    since = minutes_between("prev_poll_time", "order_creation_time")
    status = F.col("connectivity_status")
    return report.select(
        "order_id",
        "outcome",
        F.col("polls_3m_before").cast("double").alias("polls_3m_before"),
        F.col("polls_3m_after").cast("double").alias("polls_3m_after"),
        F.col("polls_1h_before").cast("double").alias("polls_1h_before"),
        F.when(total > 0, (total - without) / total).otherwise(F.lit(0.0)).alias("error_share_1h"),
        F.coalesce(F.log1p(F.greatest(since, F.lit(0.0))), F.lit(0.0)).alias("log_minutes_since_poll"),
        F.col("prev_poll_time").isNull().cast("double").alias("no_prev_poll"),
        (status == "ONLINE").cast("double").alias("status_online"),
        (status == "OFFLINE").cast("double").alias("status_offline"),
        (~status.isin("ONLINE", "OFFLINE")).cast("double").alias("status_unknown"),
    )


def missed_order_model(report: DataFrame) -> tuple[DataFrame, float | None]:
    """Fit a logistic regression of MISSED against the other outcomes on the
    labeled orders not held out (order_id mod 5 != 0); score every order.

    Returns the scores (order_id, held_out, p_missed) and the area under the
    ROC curve on the labeled held-out orders (None if they hold one class).
    """
    # Fitting, testing and scoring each read the features; the report is made once.
    feats = stable(order_features(report))
    label = F.when(F.col("outcome") == "MISSED", 1.0).when(
        F.col("outcome").isin("DELIVERED", "CANCELLED"), 0.0
    )
    data = (
        VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features")
        .transform(feats)
        .withColumn("label", label)
        .withColumn("held_out", (F.col("order_id") % 5) == 0)
    )
    train = data.where(F.col("label").isNotNull() & ~F.col("held_out"))
    lr = LogisticRegression(maxIter=100, regParam=0.01, standardization=True)
    model = lr.fit(train)
    scored = model.transform(data).withColumn(
        "p_missed", vector_to_array("probability")[1]
    )
    test = scored.where(F.col("label").isNotNull() & F.col("held_out"))
    auc = None
    classes = test.select("label").distinct().count()
    if classes == 2:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
        ).evaluate(test)
        log.info("missed_order_model held-out AUC %.4f", auc)
    return scored.select("order_id", "held_out", "p_missed"), auc


def missed_order_model_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The missed-order model's held-out area under the ROC curve, with the
    number of labeled orders it was trained and evaluated on (one row)."""
    dispatches, polls, connectivity = load_dataset(spark, data_dir)
    _, auc = missed_order_model(order_context_report(dispatches, polls, connectivity))
    labeled = distinct_orders(dispatches).select(
        "order_id", F.col("outcome").isin("MISSED", "DELIVERED", "CANCELLED").alias("_labeled")
    ).where("_labeled")
    counts = labeled.agg(
        F.count_if(F.col("order_id") % 5 != 0).alias("train_orders"),
        F.count_if(F.col("order_id") % 5 == 0).alias("held_out_orders"),
    )
    return counts.select(F.lit(auc).cast("double").alias("held_out_auc"), "train_orders", "held_out_orders")


def missed_order_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dispatches, polls, connectivity = load_dataset(spark, data_dir)
    report = order_context_report(dispatches, polls, connectivity)
    scores, _ = missed_order_model(report)
    return scores


def hourly_errors(polls: DataFrame) -> DataFrame:
    """Failed and total polls per device and hour (hours with polls only)."""
    return (
        polls.where(F.col("device_id").isNotNull() & F.col("creation_time").isNotNull())
        .groupBy("device_id", floor_time("creation_time", 3600).alias("hour"))
        .agg(F.count(F.lit(1)).alias("polls"), F.count("error_code").alias("errors"))
    )


FORECAST_HOURS = 24
FORECAST_DECAY = 0.8


def device_error_forecast(polls: DataFrame, hours: int = FORECAST_HOURS, decay: float = FORECAST_DECAY) -> DataFrame:
    """Failed polls expected in the hour after each device's last polled hour.

    Polls dated after their own arrival come from broken clocks and are left
    out, so no forecast lies beyond the latest arrival plus an hour.

    The forecast is an exponentially weighted mean of the failed polls in the
    last ``hours`` hours (weight ``decay`` ** hours back; hours without polls
    count as 0). Only the per-(device, hour) aggregate is windowed, so the
    cost is one grouped pass over the polls.
    """
    per_hour = hourly_errors(polls.where("creation_time <= received_at"))
    last = per_hour.groupBy("device_id").agg(F.max("hour").alias("_last"))
    lag = (micros_between("hour", "_last") / F.lit(3_600_000_000)).cast("int")
    recent = per_hour.join(last, "device_id").withColumn("_lag", lag).where(F.col("_lag") < hours)
    norm = sum(decay**i for i in range(hours))
    return recent.groupBy("device_id", "_last").agg(
        (F.sum(F.col("errors") * F.pow(F.lit(decay), F.col("_lag"))) / F.lit(norm)).alias("forecast_errors"),
        F.sum(F.when(F.col("_lag") == 0, F.col("errors"))).cast("long").alias("last_hour_errors"),
        F.sum("errors").cast("long").alias("recent_errors"),
        F.sum("polls").cast("long").alias("recent_polls"),
    ).select(
        "device_id",
        (F.col("_last") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
        "last_hour_errors",
        "recent_errors",
        "recent_polls",
        "forecast_errors",
    )


def device_error_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_error_forecast(read_table(spark, data_dir, "polls"))


def poll_anomaly_scores(polls: DataFrame) -> DataFrame:
    """Robust z-scores of each device-hour's poll count, error rate and
    largest gap against the device's own hours (median and MAD); ``score``
    is the largest absolute z."""
    gaps = poll_time_gaps(polls).withColumn("hour", floor_time("creation_time", 3600))
    hourly = gaps.groupBy("device_id", "hour").agg(
        F.sum("n").cast("long").alias("polls"),
        F.sum("n_err").cast("long").alias("errors"),
        (F.max("gap_us").cast("double") / F.lit(1e6)).alias("max_gap_seconds"),
    ).withColumn("error_rate", F.col("errors") / F.col("polls"))
    metrics = ["polls", "error_rate", "max_gap_seconds"]
    med = hourly.groupBy("device_id").agg(
        *[F.percentile_approx(F.col(m).cast("double"), 0.5, 1000).alias(f"_med_{m}") for m in metrics]
    )
    dev = hourly.join(med, "device_id").withColumns(
        {f"_dev_{m}": F.abs(F.col(m) - F.col(f"_med_{m}")) for m in metrics}
    )
    mad = dev.groupBy("device_id").agg(
        *[F.percentile_approx(f"_dev_{m}", 0.5, 1000).alias(f"_mad_{m}") for m in metrics]
    )
    scored = dev.join(mad, "device_id")
    # A device that is the same most hours has no spread. Its measures still
    # vary by chance: counts by their square root, rates by that of a share of
    # the hour's polls, gaps by a minute or their usual length.
    usual = F.greatest(F.col("_med_error_rate"), F.lit(1.0) / F.greatest("_med_polls", F.lit(1.0)))
    noise = {
        "polls": F.sqrt(F.greatest("_med_polls", F.lit(1.0))),
        "error_rate": F.sqrt(usual / F.greatest("polls", F.lit(1))),
        "max_gap_seconds": F.greatest("_med_max_gap_seconds", F.lit(60.0)),
    }
    zs = {}
    for m in metrics:
        scale = F.greatest(F.col(f"_mad_{m}") * F.lit(1.4826), noise[m])
        zs[f"z_{m}"] = F.coalesce((F.col(m) - F.col(f"_med_{m}")) / scale, F.lit(0.0))
    scored = scored.withColumns(zs)
    return scored.select(
        "device_id",
        "hour",
        "polls",
        "errors",
        "error_rate",
        "max_gap_seconds",
        *zs,
        F.greatest(*[F.abs(F.col(z)) for z in zs]).alias("score"),
    )


def poll_anomaly_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_anomaly_scores(read_table(spark, data_dir, "polls"))
