"""Predict at dispatch whether a device will poll in time to get its order."""

from __future__ import annotations

import logging
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.config import stable
from aroundtime.functions.timecols import micros_between
from aroundtime.operators.temporal import MINUTE_US
from aroundtime.plans.known import order_context_as_known
from aroundtime.plans.learning import order_features
from aroundtime.plans.report import nearest_polls, order_anchors
from aroundtime.sources.tables import load_dataset

log = logging.getLogger(__name__)

REACH_US = 3 * MINUTE_US
HELD_OUT_US = 7 * 24 * 60 * MINUTE_US
FEATURES = [
    "polled_3m",
    "log_polls_3m",
    "log_polls_1h",
    "error_share_1h",
    "log_minutes_since_poll",
    "no_prev_poll",
    "status_online",
    "status_offline",
    "day_sin",
    "day_cos",
]


def reachability_features(orders: DataFrame, polls: DataFrame, connectivity: DataFrame) -> DataFrame:
    """Per order: order_id, reached (did the device poll within three minutes;
    NULL without an order time), held_out (orders of the last seven days) and
    ``FEATURES``, which rest only on rows received by the time of the order."""
    anchors = order_anchors(orders)
    # The outcome is not known at dispatch; order_features only passes it on.
    known = order_context_as_known(anchors.withColumn("outcome", F.lit(None).cast("string")), polls, connectivity)
    seen = order_features(known).withColumns(
        {
            "polled_3m": (F.col("polls_3m_before") > 0).cast("double"),
            "log_polls_3m": F.log1p("polls_3m_before"),
            "log_polls_1h": F.log1p("polls_1h_before"),
        }
    )
    after = nearest_polls(anchors, polls).select("order_id", "next_poll_time")
    hour = F.coalesce(F.hour("order_creation_time") + F.minute("order_creation_time") / 60, F.lit(0.0)) * (2 * math.pi / 24)
    latest = F.lit(anchors.agg(F.max("order_creation_time")).first()[0]).cast("timestamp_ntz")
    wait = micros_between("order_creation_time", "next_poll_time")
    return (
        anchors.join(after, "order_id", "left")
        .join(seen, "order_id")
        .withColumns({"day_sin": F.sin(hour), "day_cos": F.cos(hour)})
        .select(
            "order_id",
            F.coalesce(micros_between("order_creation_time", latest) < HELD_OUT_US, F.lit(False)).alias("held_out"),
            F.when(F.col("order_creation_time").isNotNull(), F.coalesce(wait <= REACH_US, F.lit(False))).alias("reached"),
            *FEATURES,
        )
    )


def device_reachability_model(features: DataFrame) -> tuple[DataFrame, float | None]:
    """Fit a logistic regression on the labeled orders that are not held out and
    score all: order_id, held_out, reached and p_reached.

    Also returns the area under the ROC curve over the held-out orders, None
    when they are all alike. If the training orders are all alike, every order
    gets their share of reached devices, or 0.5 when there are none.
    """
    features = stable(features)
    label = F.col("reached").cast("double")
    mine, held = ~F.col("held_out"), F.col("held_out")
    share, held_share = features.agg(F.avg(F.when(mine, label)), F.avg(F.when(held, label))).first()
    columns = ["order_id", "held_out", "reached"]
    if share in (None, 0.0, 1.0):
        return features.select(*columns, F.lit(0.5 if share is None else share).alias("p_reached")), None
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features).withColumn("label", label)
    model = LogisticRegression(maxIter=100, regParam=0.001).fit(data.where("label IS NOT NULL AND NOT held_out"))
    scored = model.transform(data)
    auc = None
    if held_share not in (None, 0.0, 1.0):
        auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored.where("label IS NOT NULL AND held_out"))
    return scored.select(*columns, vector_to_array("probability")[1].alias("p_reached")), auc


def device_reachability_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's probability that its device polls within three minutes; the
    held-out area under the ROC curve goes to the log."""
    scores, auc = device_reachability_model(reachability_features(*load_dataset(spark, data_dir)))
    log.info("device_reachability_model held-out AUC %s", auc)
    return scores
