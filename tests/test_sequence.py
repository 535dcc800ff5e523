"""Bucketed running windows and time-relative joins against direct
computations, on small made-up tables with tiny buckets so that history is
carried across many bucket boundaries."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aroundtime.operators.sequence import Running, running_window, trailing_count_halo
from aroundtime.operators.temporal import asof_join, interval_join, window_edge_counts

BASE = datetime(2024, 1, 1)
SCHEMA = "k string, t timestamp_ntz, seq long, v long"

events_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.one_of(st.none(), st.integers(0, 400)),
        st.integers(0, 5),
    ),
    min_size=0,
    max_size=40,
)
anchors_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 400))),
    min_size=1,
    max_size=15,
)


def _ts(minutes):
    return None if minutes is None else BASE + timedelta(minutes=minutes)


def _events(spark, rows):
    data = [(k, _ts(m), i, v) for i, (k, m, v) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def _anchors(spark, rows):
    data = [(i, k, _ts(m)) for i, (k, m) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, ak string, at timestamp_ntz")


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=events_strategy)
def test_running_window_matches_plain_window(spark, rows):
    df = _events(spark, rows)
    got = running_window(
        df,
        keys=["k"],
        time_col="t",
        tiebreak=["seq"],
        specs=[
            Running("run_max", "max", F.col("v")),
            Running("run_sum", "sum", F.col("v"), inclusive=False),
            Running("prev", "prev", F.col("v")),
            Running("next_min", "min", F.col("v"), reverse=True),
        ],
        bucket_seconds=3600,
    ).toPandas()
    pdf = pd.DataFrame([(k, m, i, v) for i, (k, m, v) in enumerate(rows) if m is not None], columns=["k", "m", "seq", "v"])
    for r in got.itertuples():
        same = pdf[(pdf.k.isna() if r.k is None else pdf.k == r.k)]
        m = int((r.t - BASE).total_seconds() // 60)
        before = same[(same.m < m) | ((same.m == m) & (same.seq < r.seq))]
        upto = pd.concat([before, same[same.seq == r.seq]])
        after = same[(same.m > m) | ((same.m == m) & (same.seq >= r.seq))]
        assert r.run_max == upto.v.max()
        assert (r.run_sum if r.run_sum == r.run_sum else 0) == (before.v.sum() if len(before) else 0)
        last = before.sort_values(["m", "seq"]).tail(1)
        assert (r.prev is None) == last.empty
        if not last.empty:
            assert r.prev["v"] == last.v.iloc[0]
        assert r.next_min == after.v.min()


@SETTINGS
@given(events=events_strategy, anchors=anchors_strategy)
def test_asof_and_interval_join_match_all_pairs(spark, events, anchors):
    ev = _events(spark, events)
    an = _anchors(spark, anchors)
    both = asof_join(
        an,
        ev,
        anchor_id="id",
        anchor_key="ak",
        anchor_time="at",
        event_key="k",
        event_time="t",
        direction="both",
        values={"n": F.count(F.lit(1))},
        bucket_seconds=3600,
    )
    got = {r["id"]: r for r in both.collect()}
    pairs = interval_join(
        an, ev, anchor_key="ak", anchor_time="at", event_key="k", event_time="t",
        lo_us=-30 * 60_000_000, hi_us=10 * 60_000_000, bucket_us=7 * 60_000_000,
    ).groupBy("id").count().collect()
    got_pairs = {r["id"]: r["count"] for r in pairs}
    edges = window_edge_counts(
        an, ev, anchor_id="id", anchor_key="ak", anchor_time="at", event_key="k", event_time="t",
        windows={"w": (-30 * 60_000_000, 10 * 60_000_000)}, bucket_seconds=3600,
    ).collect()
    got_edges = {r["id"]: r["w"] for r in edges}
    for i, (k, m) in enumerate(anchors):
        if m is None:
            assert i not in got
            continue
        same = [(em, v) for (ek, em, v) in events if ek == k and em is not None]
        prev = max((em for em, _ in same if em <= m), default=None)
        nxt = min((em for em, _ in same if em >= m), default=None)
        back, fwd = got[i]["backward"], got[i]["forward"]
        assert (back["match_time"] if back else None) == _ts(prev)
        assert (fwd["match_time"] if fwd else None) == _ts(nxt)
        if prev is not None:
            assert back["n"] == sum(1 for em, _ in same if em == prev)
        inside = sum(1 for em, _ in same if -30 <= em - m <= 10)
        assert got_pairs.get(i, 0) == inside
        assert got_edges.get(i, 0) == inside


@SETTINGS
@given(rows=events_strategy)
def test_trailing_counts_match_direct_range(spark, rows):
    df = _events(spark, rows).where(F.col("k").isNotNull())
    got = trailing_count_halo(
        df, keys=["k"], time_col="t", span_seconds=600, counts={"n": F.lit(1), "s": F.col("v")},
        bucket_seconds=7200,
    ).collect()
    located = [(k, m, v) for (k, m, v) in rows if k is not None and m is not None]
    for r in got:
        m = int((r["t"] - BASE).total_seconds() // 60)
        window = [(mm, v) for (k, mm, v) in located if k == r["k"] and m - 10 <= mm <= m]
        assert r["n"] == len(window)
        assert r["s"] == sum(v for _, v in window)


def test_nearest_polls_on_real_tables(spark, data_root):
    """Results equal the plain all-pairs answer on the smallest tables."""
    import duckdb

    data_dir = f"{data_root}/sf0.001"
    orders = spark.read.parquet(f"{data_dir}/dispatches.parquet").select(
        "order_id", "device_id", "order_creation_time"
    ).distinct()
    polls = spark.read.parquet(f"{data_dir}/polls.parquet").select(
        F.col("device_id").alias("p_device"), "creation_time"
    )
    got = asof_join(
        orders,
        polls,
        anchor_id="order_id",
        anchor_key="device_id",
        anchor_time="order_creation_time",
        event_key="p_device",
        event_time="creation_time",
        direction="both",
    ).select("order_id", "backward.match_time", F.col("forward.match_time").alias("next_time")).collect()
    expected = duckdb.sql(
        f"""
        WITH o AS (SELECT DISTINCT order_id, device_id, order_creation_time
                   FROM read_parquet('{data_dir}/dispatches.parquet'))
        SELECT o.order_id,
               max(p.creation_time) FILTER (WHERE p.creation_time <= o.order_creation_time),
               min(p.creation_time) FILTER (WHERE p.creation_time >= o.order_creation_time)
        FROM o LEFT JOIN read_parquet('{data_dir}/polls.parquet') p
          ON o.device_id IS NOT DISTINCT FROM p.device_id AND p.creation_time IS NOT NULL
        WHERE o.order_creation_time IS NOT NULL
        GROUP BY o.order_id
        """
    ).fetchall()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_a_broken_clock_does_not_merge_buckets(spark):
    """A busy key stays spread over its hours when one of its rows lies
    decades away."""
    times = [(BASE + timedelta(seconds=20 * i),) for i in range(5000)] + [(datetime(1970, 1, 1),)]
    df = spark.createDataFrame(times, "t timestamp_ntz").withColumn("k", F.lit("busy"))
    run = running_window(
        df, keys=["k"], time_col="t", specs=[Running("n", "sum", F.lit(1))], keep_bucket=True
    )
    assert run.groupBy("_rw_b").count().agg(F.max("count")).first()[0] <= 180
    assert run.agg(F.max("n")).first()[0] == 5001
