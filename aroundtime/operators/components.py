"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aroundtime.config import stable


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """One contraction of an edge list with ``src`` > ``dst``.

    First every vertex links its larger neighbours to the smallest vertex it
    knows, then its smaller ones. Both steps keep the components and replace
    chains by stars, so path lengths shrink by a constant factor each time.
    """
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_least"))
    wide = (
        both.join(least, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.least("src", "_least").alias("dst"))
        .distinct()
    )
    down = wide.groupBy("src").agg(F.min("dst").alias("_least"))
    return (
        wide.join(down, "src")
        .select(F.explode(F.array(F.struct("src", "_least"), F.struct(F.col("dst").alias("src"), "_least"))).alias("e"))
        .select("e.src", F.col("e._least").alias("dst"))
        .where(F.col("src") > F.col("dst"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex of ``edges`` (src, dst) with the smallest vertex of
    its component; columns ``v`` and ``label``.

    Edges are contracted until nothing changes: every vertex then points at
    the smallest of its component. The number of passes grows with the
    logarithm of the longest path and has no limit. Each pass is written to
    the checkpoint folder, so a lost executor repeats one pass at most.
    Self-links and repeated edges are allowed; edges with a null end are not.
    """
    given = stable(edges.select("src", "dst"))
    current = stable(
        given.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )
    seen = None
    while True:
        # The edge set is final when its size and hash stay as they were.
        state = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(src, dst))")).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = stable(_toward_smallest(current))
    vertices = given.select(F.col("src").alias("v")).unionByName(given.select(F.col("dst").alias("v"))).distinct()
    return vertices.join(current.withColumnRenamed("src", "v"), "v", "left").select(
        "v", F.coalesce("dst", "v").alias("label")
    )
