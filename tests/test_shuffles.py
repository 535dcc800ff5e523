"""How often the plans send their rows through a shuffle, and that rows which
are read several times are made once."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from pyspark.sql import functions as F

from aroundtime.operators.temporal import asof_join
from aroundtime.plans.devices import device_sessions
from aroundtime.plans.known import order_context_as_known
from aroundtime.plans.learning import missed_order_model
from aroundtime.plans.report import nearest_polls, order_context_report

START = datetime(2024, 5, 1, 12)


def at(minutes):
    return None if minutes is None else START + timedelta(minutes=minutes)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture(scope="module")
def tables(spark):
    orders = [(i, f"d{i % 3}", at(7 * i), "app", ["MISSED", "DELIVERED"][i % 2], None) for i in range(40)]
    polls = [(i, f"d{i % 3}", at(i), 200, None if i % 4 else "TIMEOUT", at(i + 1)) for i in range(300)]
    log = [(i, f"d{i % 3}", at(20 * i), ["ONLINE", "OFFLINE"][i % 2], at(20 * i)) for i in range(15)]
    return (
        spark.createDataFrame(
            orders,
            "order_id long, device_id string, order_creation_time timestamp_ntz, channel string, outcome string, courier_note string",
        ),
        spark.createDataFrame(
            polls, "seq long, device_id string, creation_time timestamp_ntz, status_code int, error_code string, received_at timestamp_ntz"
        ),
        spark.createDataFrame(log, "seq long, device_id string, creation_time timestamp_ntz, status string, received_at timestamp_ntz"),
    )


def test_model_reads_its_features_instead_of_the_report(tables):
    scores, auc = missed_order_model(order_context_report(*tables))
    assert auc is not None and scores.count() == 40
    assert "Join" not in scores._jdf.queryExecution().toString()


def test_nearest_polls(tables):
    orders, polls, _ = tables
    near = nearest_polls(orders, polls)
    assert near.columns == ["order_id", "prev_poll_time", "next_poll_time"]
    assert shuffles(near) <= 3


def test_sessions(tables):
    assert shuffles(device_sessions(tables[1])) <= 4


def test_lookups_by_arrival(tables):
    assert shuffles(order_context_as_known(*tables, keys={"status": [], "error": []})) <= 27


def test_least_value_at_the_nearest_time(spark):
    events = [("a", at(1), 9), ("a", at(5), None), ("a", at(5), 4), ("a", at(5), 2), ("a", at(9), 7), ("a", at(9), None), ("b", at(3), None)]
    anchors = [(1, "a", at(6)), (2, "a", at(5)), (3, "b", at(3)), (4, "c", at(1)), (5, "a", at(0))]
    got = asof_join(
        spark.createDataFrame(anchors, "id int, k string, t timestamp_ntz"),
        spark.createDataFrame(events, "e string, s timestamp_ntz, n int"),
        anchor_id="id",
        anchor_key="k",
        anchor_time="t",
        event_key="e",
        event_time="s",
        direction="both",
        least=F.col("n"),
    )
    rows = {r["id"]: [(r[d] and r[d]["match_time"], r[d] and r[d]["least"]) for d in ("backward", "forward")] for r in got.collect()}
    assert rows == {
        1: [(at(5), 2), (at(9), 7)],
        2: [(at(5), 2), (at(5), 2)],
        3: [(at(3), None), (at(3), None)],
        4: [(None, None), (None, None)],
        5: [(None, None), (at(1), 9)],
    }
