"""Co-outage groups against a brute-force pair graph on made-up status logs
with shared outages."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aroundtime.operators.components import connected_components
from aroundtime.plans.graph import co_outage_links

BASE = datetime(2024, 1, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from([f"d{i}" for i in range(8)]), st.integers(0, 6), st.sampled_from(["OFFLINE", "ONLINE"])),
    min_size=0,
    max_size=60,
)


def brute_force(rows, min_shared=3):
    minutes = {}
    for d, m, s in rows:
        if s == "OFFLINE":
            minutes.setdefault(d, set()).add(m)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in combinations(sorted(minutes), 2):
        if len(minutes[a] & minutes[b]) >= min_shared:
            parent[find(b)] = find(a)
    groups = {}
    for d in parent:
        groups.setdefault(find(d), []).append(d)
    return {d: (min(g), len(g)) for g in groups.values() for d in g}


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, limit=st.sampled_from([3, 4, 40]))
def test_components_match_pair_graph(spark, rows, limit):
    data = [(d, BASE + timedelta(minutes=m, seconds=i % 50), s, i) for i, (d, m, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "device_id string, creation_time timestamp_ntz, status string, seq long")
    labels = connected_components(co_outage_links(df, subset_limit=limit))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    got = {r["v"]: (r["label"], r["n"]) for r in labels.join(sizes, "label").collect()}
    assert got == brute_force(rows)


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id as src", "id + 1 as dst")
    edges = chain.unionByName(spark.createDataFrame([(900, 901), (901, 901), (950, 950)], "src long, dst long"))
    labels = {r["v"]: r["label"] for r in connected_components(edges).collect()}
    assert labels == {**{i: 0 for i in range(301)}, 900: 900, 901: 900, 950: 950}
    assert connected_components(edges.where("false")).count() == 0
