"""Approximate nearest neighbours by cosine, from a neighbour graph.

NN-descent builds the graph: every vector keeps a list of the nearest others
seen so far, and since a neighbour's neighbour is likely to be near as well,
the members of each list are compared with each other, round by round, until
the lists hardly change. A query starts at its own vector's list and moves on
to the lists of the nearest vectors found, until none of them is new.

The lists start from cells of a few random partitions of space. In each round
a task takes a part of the lists and asks for the vectors that they name, each
once, so a vector travels to a task at most once a round. There are only more
parts than ``PARTS`` where a task could not hold the vectors of its part.
Vectors are compared in half precision; results carry exact scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aroundtime.config import measured
from aroundtime.llm.groups import sorted_units
from aroundtime.sources.tables import read_table

NEIGHBOURS = 48  # in a list of the graph
TREES = 4  # random partitions that the lists start from
CELL = 2048  # vectors compared with each other in a cell, at most about
PARTS = 8  # of the lists or searches, at least; a task works on one part at a time
PART = 800_000  # vectors that a task holds for its part, about
FOUND = 4_000_000  # entries that a task collects before it passes them on
CHANGING = 0.15  # the graph is finished when a smaller share of its entries is new
POOL = 64  # nearest vectors that a search keeps, and visits

LISTS = "node long, near array<long>, score array<float>, fresh array<boolean>"


def _codes(dims: int, bits: int) -> np.ndarray:
    return np.random.default_rng(11).normal(size=(dims, TREES * bits)).astype(np.float32)


def _prepare(batches: Iterable[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """Each vector at unit length in half precision, and its cell in each tree."""
    weights = 1 << np.arange(bits, dtype=np.int64)
    for batch in batches:
        if len(batch):
            vectors = np.stack(batch["vector"].to_numpy()).astype(np.float64)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps the squares finite
            unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float16)
            side = unit.astype(np.float32) @ _codes(unit.shape[1], bits) > 0
            cells = side.reshape(len(unit), TREES, bits) @ weights
            yield pd.DataFrame({"node": batch["node"], "unit": [u.tobytes() for u in unit], "cells": list(cells)})


def _units(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.float16).reshape(len(column), -1)


def _lists(target: np.ndarray, near: np.ndarray, score: np.ndarray, fresh: np.ndarray, size: int) -> pd.DataFrame:
    """The ``size`` best distinct entries of each target. Of equal entries one
    that isn't fresh stays."""
    order = np.lexsort((fresh, near, target))
    target, near, score, fresh = target[order], near[order], score[order], fresh[order]
    first = np.ones(len(target), dtype=bool)
    first[1:] = (target[1:] != target[:-1]) | (near[1:] != near[:-1])
    target, near, score, fresh = target[first], near[first], score[first], fresh[first]
    order = np.lexsort((near, -score, target))
    target, near, score, fresh = target[order], near[order], score[order], fresh[order]
    start = np.flatnonzero(np.diff(target, prepend=target[:1] - 1))
    place = np.arange(len(target)) - np.repeat(start, np.diff(start, append=len(target)))
    keep = place < size
    target, columns = target[keep], (near[keep], score[keep], fresh[keep])
    start = np.flatnonzero(np.diff(target, prepend=target[:1] - 1))
    lists = [pd.Series(np.split(c, start[1:]) if len(start) else [], dtype=object) for c in columns]
    return pd.DataFrame({"node": target[start], "near": lists[0], "score": lists[1], "fresh": lists[2]})


def _within_cells(batches: Iterable[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """For each vector its nearest ones in the cell."""
    for cell in sorted_units(batches):
        nodes, unit = cell["node"].to_numpy(), _units(cell["unit"]).astype(np.float32)
        size_here = min(size, len(nodes) - 1)
        if size_here:
            score = unit @ unit.T
            np.fill_diagonal(score, -np.inf)
            best = np.argpartition(-score, size_here - 1, axis=1)[:, :size_here]
            found = np.take_along_axis(score, best, axis=1)
            fresh = np.ones(size_here, dtype=bool)
            yield pd.DataFrame({"node": nodes, "near": list(nodes[best]), "score": list(found), "fresh": [fresh] * len(nodes)})


def _merged(batches: Iterable[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """One list per node, from rows sorted by node."""

    def whole() -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = int(np.searchsorted(rows["node"].to_numpy(), rows["node"].iloc[-1])) if len(rows) else 0
            yield rows.iloc[:last]
            rest = rows.iloc[last:]
        if rest is not None:
            yield rest

    for rows in whole():
        if len(rows):
            node = np.repeat(rows["node"].to_numpy(), rows["near"].map(len))
            yield _lists(node, *[np.concatenate(rows[c].to_numpy()) for c in ("near", "score", "fresh")], size)


def _best(lists: DataFrame, size: int) -> DataFrame:
    """The lists of each node merged into one of its ``size`` best entries."""
    return lists.repartition("node").sortWithinPartitions("node").mapInPandas(lambda b: _merged(b, size), LISTS)


class _Comparisons:
    """Entries that would improve the lists of one part's nodes."""

    def __init__(self, vectors: list[tuple[np.ndarray, ...]], size: int) -> None:
        ids, unit, worst = (np.concatenate(c) for c in zip(*vectors))
        order = np.argsort(ids)
        self.ids, self.unit, self.worst, self.size = ids[order], unit[order], worst[order], size
        self.found: list[tuple[np.ndarray, ...]] = []
        self.count = 0

    def add(self, work: pd.DataFrame, siblings: bool) -> None:
        """Compare each row's node with the row's other nodes, or ``siblings``:
        all of them with each other where one of the two is fresh."""
        own = np.searchsorted(self.ids, work["node"].to_numpy())
        members = np.searchsorted(self.ids, np.stack(work["near"].to_numpy()))
        targets, useful = own[:, None], True
        if siblings:
            targets = members = np.column_stack((members, own))
            fresh = np.column_stack((np.stack(work["fresh"].to_numpy()), np.zeros(len(work), dtype=bool)))
            useful = fresh[:, :, None] | fresh[:, None, :]
        unit = self.unit[members].astype(np.float32)
        score = (unit if siblings else self.unit[targets].astype(np.float32)) @ unit.transpose(0, 2, 1)
        better = (score > self.worst[targets][:, :, None]) & (targets[:, :, None] != members[:, None, :]) & useful
        row, i, j = np.nonzero(better)
        self.found.append((self.ids[targets[row, i]], self.ids[members[row, j]], score[row, i, j]))
        self.count += len(row)

    def best(self) -> pd.DataFrame:
        """The best entries found since the last call."""
        target, near, score = (np.concatenate(c) for c in zip(*self.found))
        self.found, self.count = [], 0
        return _lists(target, near, score, np.ones(len(target), dtype=bool), self.size)


def _compared(batches: Iterable[pd.DataFrame], siblings: bool, size: int) -> Iterator[pd.DataFrame]:
    """The best new entries from each part: rows (node, unit, worst) with the
    part's vectors, and after them its comparisons (node, near, fresh)."""
    part, vectors, current = None, [], None
    for batch in batches:
        for key, rows in batch.groupby("part", sort=False):
            if key != part:
                if current and current.found:
                    yield current.best()
                part, vectors, current = key, [], None
            given = rows["unit"].notna()
            if given.any():  # as arrays, which take half the memory of the rows
                new = rows[given]
                vectors.append((new["node"].to_numpy(), _units(new["unit"]), new["worst"].to_numpy(np.float32)))
            work = rows[~given]
            if len(work) and current is None:
                current, vectors = _Comparisons(vectors, size), []
            for _, same in work.groupby(work["near"].map(len)):
                for start in range(0, len(same), 256):
                    current.add(same.iloc[start : start + 256], siblings)
                    if current.count > FOUND:
                        yield current.best()
    if current and current.found:
        yield current.best()


def _parts(entries: int, nodes: int) -> int:
    """In how many parts to take lists with ``entries`` entries in all, so
    that a part names about ``PART`` of the ``nodes`` at most."""
    if nodes <= PART:
        return PARTS
    # Of n nodes, e entries at random name n * (1 - exp(-e / n)).
    return max(PARTS, int(np.ceil(entries / nodes / -np.log1p(-PART / nodes))))


def _worst(size: int) -> Column:
    """The score that a new entry has to beat."""
    return F.when(F.size("score") >= size, F.array_min("score")).otherwise(F.lit(-2.0)).cast("float").alias("worst")


def _improved(lists: DataFrame, work: DataFrame, vectors: DataFrame, siblings: bool, size: int) -> DataFrame:
    """``lists`` with what the comparisons of ``work`` (part, node, near, fresh)
    add to them."""
    asked = work.select("part", F.explode(F.concat("near", F.array("node"))).alias("node")).distinct()
    known = vectors.select("node", "unit").join(lists.select("node", _worst(size)), "node", "left").na.fill(-2.0, ["worst"])
    together = asked.join(known, "node").unionByName(work, allowMissingColumns=True).repartition("part")
    found = together.sortWithinPartitions("part", F.col("unit").isNull()).mapInPandas(
        lambda batches: _compared(batches, siblings, size), LISTS
    )
    return _best(lists.unionByName(found), size)


def neighbour_graph(vectors: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """For each of ``vectors`` (node, unit, cells) the list of its nearest."""
    count = vectors.count()
    cells = vectors.select("node", "unit", F.posexplode("cells").alias("tree", "cell"))
    splits = cells.groupBy("tree", "cell").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("splits"))
    # A crowded cell is cut at random.
    unit = F.xxhash64("tree", "cell", F.pmod(F.xxhash64("node", "tree"), F.col("splits")))
    placed = cells.join(splits, ["tree", "cell"]).select("node", "unit", unit.alias("_unit"))
    started = placed.repartition("_unit").sortWithinPartitions("_unit").mapInPandas(
        lambda batches: _within_cells(batches, neighbours), LISTS
    )
    graph = measured(_best(started, neighbours))
    part = F.pmod(F.xxhash64("node"), F.lit(_parts(count * (neighbours + 1), count))).alias("part")
    while (graph.agg(F.avg(F.size(F.filter("fresh", lambda f: f)) / F.size("fresh"))).first()[0] or 0) > CHANGING:
        seen = graph.withColumn("fresh", F.transform("fresh", lambda _: F.lit(False)))
        graph = measured(_improved(seen, graph.select(part, "node", "near", "fresh"), vectors, True, neighbours))
    return graph


def search(graph: DataFrame, vectors: DataFrame, nodes: DataFrame, pool: int = POOL) -> DataFrame:
    """For each of ``nodes`` (node) the nearest that a greedy search finds."""
    # A search visits at most its whole pool in a round, and asks for each list there.
    entries = nodes.count() * pool * (NEIGHBOURS + 1)
    part = F.pmod(F.xxhash64("node"), F.lit(_parts(entries, vectors.count()))).alias("part")
    every = F.transform("near", lambda _: F.lit(True)).alias("fresh")
    found = measured(graph.join(nodes, "node", "left_semi").select("node", "near", "score", every))
    while True:
        visits = found.select("node", F.explode(F.arrays_zip("near", "fresh")).alias("to")).where("to.fresh")
        if visits.isEmpty():
            return found
        lists = graph.select(F.col("node").alias("_at"), "near")
        work = visits.join(lists, F.col("to.near") == F.col("_at")).select(part, "node", "near")
        seen = found.withColumn("fresh", F.transform("fresh", lambda _: F.lit(False)))
        found = measured(_improved(seen, work, vectors, False, pool))


def _dot(a: str, b: str) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def nearest_neighbours(rows: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row that ``queries`` selects.

    Columns: query_id, rank from 1, vec_id, score (the cosine in double
    precision); nearest first, ties to the smaller id. All vectors have the
    same length. Those that are null or zero or hold a null or non-finite
    number take no part. Equal vectors are one node of the graph, of which the
    smallest ids are given. With k rows or fewer all others are returned; an
    empty table gives no row. Other columns play no part.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    source = rows.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), queries.alias("asked"))
    source = source.where(usable & F.exists("vector", lambda x: x != 0))
    # Of each group of equal vectors the k + 1 smallest ids can be in a result.
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    copies = measured(source.select("vec_id", "vector", rank.alias("place")).where(F.col("place") <= k + 1).distinct())
    first = copies.where("place = 1").select(F.col("vec_id").alias("node"), "vector")
    bits = max(1, int(np.ceil(np.log2(max(1, 2 * first.count() / CELL)))))
    vectors = measured(first.mapInPandas(lambda b: _prepare(b, bits), "node long, unit binary, cells array<long>"))

    asked = source.where("asked").select(F.col("vec_id").alias("query_id"), "vector")
    asked = asked.join(first, "vector").select("query_id", "node", F.col("vector").alias("_q")).distinct()
    found = search(neighbour_graph(vectors), vectors, asked.select("node").distinct())
    # A query's equals are near it too; a vector alone in its table has no list.
    near = F.concat(F.array("node"), F.coalesce("near", F.array().cast("array<long>")))
    found = asked.select("node").distinct().join(found, "node", "left").select("node", F.explode(near).alias("near"))
    members = copies.join(first.withColumnRenamed("node", "near"), "vector").select("near", "vec_id", "vector")
    scored = (
        asked.join(found, "node")
        .join(members, "near")
        .where("query_id != vec_id")
        .select("query_id", "vec_id", (_dot("_q", "vector") / F.sqrt(_dot("_q", "_q") * _dot("vector", "vector"))).alias("score"))
    )
    nearest = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return scored.select("query_id", F.row_number().over(nearest).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding."""
    rows = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return nearest_neighbours(rows, F.col("vec_id") % 50 == 0)
