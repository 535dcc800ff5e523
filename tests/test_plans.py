"""Physical plans: no nested-loop or cartesian joins, no window over a whole
table, scans pruned to the columns used, Python only in the archive scan."""

from __future__ import annotations

from datetime import datetime

import pytest

from jobs import job

CORE = [
    "order_context_report",
    "window_poll_counts",
    "nearest_poll_times",
    "latest_connectivity",
    "device_sessions",
    "rolling_error_rate",
    "error_bursts",
    "window_poll_counts_custom",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_core_plans_have_no_pairwise_joins_or_global_windows(spark, data_root, name):
    plan = _plan(job(name)(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    windows = [ln for ln in plan.splitlines() if ln.strip().lstrip("+-: ").startswith("Window [")]
    for line in windows:
        assert "], [], [" not in line, line


def test_poll_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(job("window_poll_counts")(spark, f"{data_root}/sf0.001"))
    scans = [ln for ln in plan.splitlines() if "polls.parquet" in ln]
    assert scans
    for ln in scans:
        assert "received_at" not in ln.split("ReadSchema:")[-1]


def test_time_filters_reach_the_poll_scan(spark, data_root):
    plan = _plan(job("nearest_poll_times")(spark, f"{data_root}/sf0.001"))
    scans = [ln for ln in plan.splitlines() if "polls.parquet" in ln]
    assert scans
    assert all("IsNotNull(creation_time)" in ln for ln in scans)


def test_pivot_count_counts_every_code_of_a_device(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = job("pivot_count")(spark, data_dir).toPandas().set_index("device_id")
    polls = spark.read.parquet(f"{data_dir}/polls.parquet").select("device_id", "status_code").toPandas()
    expected = polls[polls["status_code"].notna()].groupby(["device_id", "status_code"], dropna=False).size()
    assert list(got.columns) == [f"status_{int(c)}" for c in sorted(polls["status_code"].dropna().unique())]
    assert int(got.to_numpy().sum()) == int(expected.sum())
    named = {(d, int(c)): n for (d, c), n in expected.items() if isinstance(d, str)}
    assert all(got.loc[d, f"status_{c}"] == n for (d, c), n in named.items())


def test_parse_timestamp_reads_times_and_nothing_else(spark, data_root):
    rows = job("parse_timestamp")(spark, f"{data_root}/sf0.01").collect()
    assert sum(r["creation_time"] is not None for r in rows) > 1000
    for r in rows:
        try:
            expected = datetime.fromisoformat(r["text"]) if r["text"] else None
        except ValueError:
            expected = None
        assert r["creation_time"] == expected, r
