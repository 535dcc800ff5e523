"""Approximate nearest neighbours against all cosines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from aroundtime.llm import neighbours
from aroundtime.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, node string, score string"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "n", "s") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def exact(vectors, query, k=5):
    x = np.array(vectors, dtype=np.float32).astype(float)
    score = x @ x[query] / np.sqrt((x * x).sum(axis=1) * (x[query] ** 2).sum())
    order = sorted((i for i in range(len(x)) if i != query), key=lambda i: (-round(score[i], 12), i))
    return [(i, score[i]) for i in order[:k]]


def test_odd_rows_and_copies(spark):
    r = np.random.default_rng(2)
    vectors = r.normal(size=(150, 8)).tolist()
    for i in range(40, 70):  # more equal vectors than a result has places
        vectors[i] = vectors[40]
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] + [1.0] * 7]
    got = nearest_neighbours(table(spark, vectors + odd), F.col("vec_id") % 10 == 0).collect()
    found = {}
    for row in sorted(got, key=lambda row: (row["query_id"], row["rank"])):
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert sorted(found) == list(range(0, 150, 10)) and len(got) == 75
    for query, near in found.items():
        want = exact(vectors, query)
        assert [i for i, _ in near] == [i for i, _ in want]
        assert np.allclose([s for _, s in near], [s for _, s in want], atol=1e-12)


def test_small_tables(spark):
    every = F.lit(True)
    assert nearest_neighbours(table(spark, []), every).collect() == []
    assert nearest_neighbours(table(spark, [[1.0, 2.0]]), every).collect() == []
    both = nearest_neighbours(table(spark, [[1.0, 0.0], [0.0, 2.0]]), every).collect()
    assert sorted(tuple(r) for r in both) == [(0, 1, 1, 0.0), (1, 1, 0, 0.0)]


def test_recall_of_descent_and_search(spark, monkeypatch):
    """With small cells the lists start poor, so the rounds have to find the rest."""
    monkeypatch.setattr(neighbours, "CELL", 256)
    monkeypatch.setattr(neighbours, "PART", 1500)
    vectors = np.random.default_rng(5).normal(size=(4000, 24)).tolist()
    got = nearest_neighbours(table(spark, vectors), F.col("vec_id") % 50 == 0).collect()
    hits = {(r["query_id"], r["vec_id"]) for r in got}
    want = {(q, i) for q in range(0, 4000, 50) for i, _ in exact(vectors, q)}
    assert len(got) == 400 and len(hits & want) >= 0.95 * len(want)


def test_rounds_do_not_inflate_estimates(spark, monkeypatch):
    """The optimizer's size of the lists stays near their true size, however many rounds made them."""
    monkeypatch.setattr(neighbours, "CELL", 128)
    vectors = table(spark, np.random.default_rng(6).normal(size=(1000, 16)).tolist())
    vectors = vectors.select(F.col("vec_id").alias("node"), F.col("embedding").alias("vector"))
    vectors = vectors.mapInPandas(lambda b: neighbours._prepare(b, 4), "node long, unit binary, cells array<long>")
    graph = neighbours.neighbour_graph(vectors)
    found = neighbours.search(graph, vectors, vectors.select("node").where("node % 50 = 0"))
    for lists in (graph, found):
        assert lists._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 30


def test_vectors_sent_grow_with_the_table():
    """A vector goes to a bounded number of parts, and a part is bounded."""
    for nodes in (1_000, 100_000, 700_000, 900_000, 10_000_000, 10**9):
        parts = neighbours._parts(49 * nodes, nodes)
        named = nodes * -np.expm1(-49 / parts)  # by a part, where entries are random
        assert named <= 1.001 * neighbours.PART
        assert parts * named <= 49 * nodes
