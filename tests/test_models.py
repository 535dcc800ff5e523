"""Approximate answers within their stated error, and model result laws."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from aroundtime.plans.approx import approx_device_gap_quantiles, approx_hourly_active_devices, heavy_hitters
from aroundtime.plans.devices import hourly_active_devices, poll_time_gaps
from aroundtime.plans.learning import (
    SHARE_COLUMNS,
    device_error_forecast,
    device_error_profile_clusters,
    missed_order_model,
    poll_anomaly_scores,
)
from aroundtime.plans.report import distinct_orders, order_context_report
from aroundtime.sources.tables import load_dataset, read_table


def test_hourly_distinct_estimates_within_five_percent(spark, data_root):
    polls = read_table(spark, f"{data_root}/sf0.01", "polls")
    est = {r["hour"]: r["devices_est"] for r in approx_hourly_active_devices(polls).collect()}
    exact = {r["hour"]: r["devices"] for r in hourly_active_devices(polls).collect()}
    assert set(est) == set(exact)
    for h, n in exact.items():
        assert abs(est[h] - n) <= 0.05 * n


def test_gap_quantiles_within_rank_error(spark, data_root):
    polls = read_table(spark, f"{data_root}/sf0.01", "polls")
    q = approx_device_gap_quantiles(polls).toPandas().set_index("device_id")
    gaps = poll_time_gaps(polls).where("gap_us IS NOT NULL").select("device_id", "gap_us").toPandas()
    for dev, g in gaps.groupby("device_id"):
        values = sorted(g.gap_us / 1e6)
        n = len(values)
        assert q.loc[dev, "gaps"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = max(1, math.ceil(p * n))
            lo = values.index(q.loc[dev, col]) + 1
            hi = n - values[::-1].index(q.loc[dev, col])
            tol = max(1, 0.01 * n)
            assert lo - tol <= target <= hi + tol, (dev, col)


def test_heavy_hitters_estimates_close_to_exact(spark):
    keys = [f"d{i % 50}" for i in range(20000)] + ["hot"] * 5000
    df = spark.createDataFrame(pd.DataFrame({"k": keys})).repartition(4)
    got = {r["key"]: r["n"] for r in heavy_hitters(df, "k", top=5, counters=8).collect()}
    assert "hot" in got
    assert abs(got["hot"] - 5000) <= len(keys) / 9


def test_clusters_sit_with_nearest_mean(spark, data_root):
    polls = read_table(spark, f"{data_root}/sf0.01", "polls")
    out = device_error_profile_clusters(polls).toPandas()
    assert out.cluster.nunique() <= 8
    means = out.groupby("cluster")[SHARE_COLUMNS].mean()
    for r in out.itertuples():
        x = pd.Series([getattr(r, c) for c in SHARE_COLUMNS], index=SHARE_COLUMNS)
        d = ((means - x) ** 2).sum(axis=1)
        assert d[r.cluster] <= d.min() + 1e-9
        assert abs(r.distance - math.sqrt(d[r.cluster])) <= 1e-6


def test_missed_order_model_scores_every_order(spark, data_root):
    dispatches, polls, status = load_dataset(spark, f"{data_root}/sf0.01")
    orders = distinct_orders(dispatches)
    scores, auc = missed_order_model(order_context_report(orders, polls, status))
    pdf = scores.toPandas()
    assert len(pdf) == orders.select("order_id").distinct().count()
    assert pdf.p_missed.between(0, 1).all()
    assert (pdf.held_out == (pdf.order_id % 5 == 0)).all()
    assert auc is None or 0.0 <= auc <= 1.0


def test_forecasts_end_with_the_arrivals(spark, data_root):
    polls = spark.read.parquet(f"{data_root}/sf0.01/polls.parquet")
    forecast = device_error_forecast(polls)
    latest = polls.agg(F.max("received_at")).first()[0]
    assert forecast.count() > 0
    assert forecast.agg(F.max("forecast_hour")).first()[0] <= latest + timedelta(hours=1)
    assert forecast.where("forecast_errors < 0 or forecast_errors > recent_errors").count() == 0


def test_a_planted_anomaly_ranks_first(spark):
    start = datetime(2026, 3, 2)
    rows = [("steady", start + timedelta(seconds=30 * i)) for i in range(120 * 48)]
    rows += [("steady", start + timedelta(hours=20, milliseconds=500 * i)) for i in range(6000)]
    df = spark.createDataFrame(rows, "device_id string, creation_time timestamp_ntz").withColumns(
        {"status_code": F.lit(200), "error_code": F.lit(None).cast("string")}
    )
    scores = poll_anomaly_scores(df).orderBy(F.desc("score")).collect()
    assert scores[0]["hour"] == start + timedelta(hours=20)
    assert scores[0]["score"] < 10_000 and scores[1]["score"] < scores[0]["score"] / 10
