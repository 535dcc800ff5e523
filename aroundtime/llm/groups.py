"""Comparing all members of a group without listing its pairs.

A group is cut into blocks by a hash of its members, and each pair of blocks
forms a unit of work for one task. Tasks compare the members of a unit as
matrices and return per-member results only, so output stays in proportion to
the members and no task needs a whole group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_block_pairs(members: DataFrame, group: str, member: str, size: str, block_rows: int) -> DataFrame:
    """Rows of ``members`` once per unit they take part in, grouped by unit.

    ``size`` is the column with the group's size: its number of members, or
    more where they are large, so that a unit fits in memory. Adds ``_unit``,
    ``_block`` (the row's own) and ``_cross`` (the unit compares two different
    blocks, not one with itself).
    """
    blocks = F.ceil(F.col(size) / F.lit(block_rows)).cast("long")
    own = members.withColumn("_block", F.pmod(F.xxhash64(member), blocks))
    units = own.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    named = units.withColumn(
        "_unit", F.xxhash64(group, F.least("_block", "_other"), F.greatest("_block", "_other"))
    )
    placed = named.withColumn("_cross", F.col("_block") != F.col("_other")).drop("_other")
    return placed.repartition("_unit").sortWithinPartitions("_unit", member)


def sorted_units(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each unit, from batches sorted by ``_unit``."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        unit = rows["_unit"].to_numpy()
        cuts = [0, *(np.flatnonzero(unit[1:] != unit[:-1]) + 1)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield rows.iloc[start:end]
        rest = rows.iloc[cuts[-1] :]
    if rest is not None and len(rest):
        yield rest


def comparable(unit: pd.DataFrame) -> np.ndarray:
    """Which pairs a unit stands for: in a unit of two blocks those between
    the blocks, else all; never a row with itself."""
    block = unit["_block"].to_numpy()
    if unit["_cross"].iloc[0]:
        return block[:, None] != block[None, :]
    return ~np.eye(len(unit), dtype=bool)


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it reaches."""
    root = np.full(len(linked), -1)
    root[~linked.any(axis=1)] = np.flatnonzero(~linked.any(axis=1))
    for i in range(len(linked)):
        if root[i] < 0:
            root[i], frontier = i, np.array([i])
            while len(frontier):
                frontier = np.flatnonzero(linked[frontier].any(axis=0) & (root < 0))
                root[frontier] = i
    return root


def shared_counts(sets: Sequence[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Size of the intersection of every two of the sets (arrays of distinct
    values), as a product of their incidence matrix in strips of columns."""
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1  # values of one set only can't be in an intersection
    keep = count[column] > 1
    owner, column = owner[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        low, high = np.searchsorted(column, [start, start + columns])
        strip = np.zeros((len(sets), min(columns, int(column[-1]) + 1 - start)), dtype=np.float32)
        strip[owner[low:high], column[low:high] - start] = 1
        total += strip @ strip.T
    return total
