"""The reachability model beats the plain share of reached devices."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from aroundtime.plans.reachability import FEATURES, device_reachability_model, reachability_features
from aroundtime.plans.report import window_poll_counts_job
from aroundtime.sources.tables import load_dataset


def test_held_out_orders_are_predicted_better_than_by_the_share(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    orders, polls, status = load_dataset(spark, data_dir)
    scores, auc = device_reachability_model(reachability_features(orders, polls, status))
    got = scores.toPandas().set_index("order_id")
    assert len(got) == orders.select("order_id").distinct().count()
    assert got.p_reached.between(0, 1).all()

    times = {r[0]: r[1] for r in orders.select("order_id", "order_creation_time").distinct().collect()}
    counts = {r["order_id"]: r["polls_3m_after"] for r in window_poll_counts_job(spark, data_dir).collect()}
    latest = max(t for t in times.values() if t)
    for row in got.itertuples():
        t = times[row.Index]
        assert row.reached == (None if t is None else counts[row.Index] > 0)
        assert row.held_out == (t is not None and latest - t < timedelta(days=7))

    labeled = got[got.reached.notna()].astype({"reached": float})
    held, train = labeled[labeled.held_out], labeled[~labeled.held_out]
    error = ((held.p_reached - held.reached) ** 2).mean()
    assert error < 0.8 * ((train.reached.mean() - held.reached) ** 2).mean()
    assert auc > 0.7


def test_orders_that_are_all_alike_get_their_share(spark):
    features = spark.range(4).select(
        F.col("id").alias("order_id"), F.lit(False).alias("held_out"), F.lit(True).alias("reached"), *[F.lit(0.0).alias(c) for c in FEATURES]
    )
    assert {r["p_reached"] for r in device_reachability_model(features)[0].collect()} == {1.0}
    nothing = device_reachability_model(features.withColumn("reached", F.lit(None).cast("boolean")))[0]
    assert {r["p_reached"] for r in nothing.collect()} == {0.5}


def test_rows_that_arrive_after_dispatch_change_no_feature(spark):
    """Made-up rows: the second poll was made before the order but came later."""
    t = datetime(2024, 1, 1, 12)
    orders = spark.createDataFrame([(1, "A", t)], "order_id long, device_id string, order_creation_time timestamp_ntz")
    poll = "seq long, device_id string, creation_time timestamp_ntz, status_code int, error_code string, received_at timestamp_ntz"
    rows = [(1, "A", t - timedelta(minutes=9), 200, None, t - timedelta(minutes=8)), (2, "A", t - timedelta(minutes=1), 500, "TIMEOUT", t + timedelta(minutes=5))]
    status = spark.createDataFrame([], "seq long, device_id string, creation_time timestamp_ntz, status string, received_at timestamp_ntz")
    first, both = (reachability_features(orders, spark.createDataFrame(rows[:n], poll), status).select(*FEATURES).first() for n in (1, 2))
    assert first == both and first["polled_3m"] == 0.0
