"""A Merkle manifest of a data set, and the check of its documents against it.

Every document is a leaf: a hash of its fields. The leaves of a source, in the
order of their ids, are hashed in runs of ``FANOUT`` until one hash is left,
and the sources' hashes in the same way, so a single root stands for all
documents. A level is built by spreading each parent's children over fanout
columns with conditional aggregates. Those columns joined together give the
parent's hash; without a child's own column they are its siblings, which are
all that is needed to compute the root again from that one document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.config import stable
from aroundtime.operators.numbering import with_row_numbers
from aroundtime.sources.tables import read_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16
NO_SIBLINGS = "array<struct<before:string,after:string>>"


def _hash(*parts: Column) -> Column:
    """SHA-256 of the parts one after another; missing ones are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def record_hash(fields: Sequence[str]) -> Column:
    """Hash of a record: each field as its length in bytes, a colon and its
    value as text, or a dash where it is null."""
    texts = [F.col(f).cast("string") for f in fields]
    sized = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return _hash(*[F.coalesce(s, F.lit("-")) for s in sized])


def _slots(fanout: int) -> list[Column]:
    return [F.col(f"_s{i}") for i in range(fanout)]


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The next level: one row per run of ``fanout`` nodes of a tree, with the
    run's nodes in the columns ``_s0``, ``_s1``, ..."""
    node = F.struct("hash", "row")
    spread = [F.max(F.when(F.col("place") % fanout == i, node)).alias(f"_s{i}") for i in range(fanout)]
    runs = nodes.groupBy("tree", F.expr(f"place div {fanout}").alias("place")).agg(
        F.max(F.expr(f"(width + {fanout - 1}) div {fanout}")).alias("width"), *spread
    )
    row = F.lit(None).cast(nodes.schema["row"].dataType).alias("row")
    return runs.withColumns({"hash": _hash(*[s["hash"] for s in _slots(fanout)]), "row": row})


def _children(parents: DataFrame, fanout: int) -> DataFrame:
    """The nodes of each parent with their ``path``: the siblings before and
    after them at every level from their own upwards."""
    slots = _slots(fanout)
    hashes = [s["hash"] for s in slots]
    nodes = [
        F.when(
            slot.isNotNull(),
            F.struct(
                F.lit(i).alias("slot"),
                slot["hash"].alias("hash"),
                slot["row"].alias("row"),
                F.struct(
                    F.concat_ws("", *hashes[:i]).alias("before"), F.concat_ws("", *hashes[i + 1 :]).alias("after")
                ).alias("siblings"),
            ),
        )
        for i, slot in enumerate(slots)
    ]
    return parents.select("tree", "place", "path", F.explode(F.array_compact(F.array(*nodes))).alias("_n")).select(
        "tree",
        (F.col("place") * fanout + F.col("_n.slot")).alias("place"),
        "_n.hash",
        "_n.row",
        F.concat(F.array("_n.siblings"), "path").alias("path"),
    )


class Trees:
    """Hash trees over ``leaves``: rows (tree, place, width, hash, row) with
    places from 0 to width - 1 in each tree and any struct as ``row``."""

    def __init__(self, leaves: DataFrame, fanout: int) -> None:
        self.fanout, self.levels = fanout, [leaves]
        width = leaves.agg(F.max("width")).first()[0] or 0
        while width > 1:
            self.levels.append(stable(_parents(self.levels[-1].where("width > 1"), fanout)))
            width = -(-width // fanout)

    def tops(self) -> DataFrame:
        """The last hash of each tree: (tree, hash)."""
        found = [level.where("width = 1").select("tree", "hash") for level in self.levels]
        out = found[0]
        for more in found[1:]:
            out = out.unionByName(more)
        return out

    def paths(self, above: DataFrame) -> DataFrame:
        """Every leaf (tree, hash, row) with its ``path`` up to its tree's top
        and on from there, as ``above`` (tree, path) has it."""
        columns = ["tree", "place", "path", *[f"_s{i}" for i in range(self.fanout)]]
        found = None
        for level in reversed(self.levels[1:]):
            parents = level.where("width = 1").join(above, "tree").select(columns)
            if found is not None:
                below = level.where("width > 1").join(found.select("tree", "place", "path"), ["tree", "place"])
                parents = parents.unionByName(below.select(columns))
            found = _children(parents, self.fanout)
        alone = self.levels[0].where("width = 1").join(above, "tree").select("tree", "place", "hash", "row", "path")
        return alone if found is None else alone.unionByName(found)


def dataset_manifest(
    docs: DataFrame,
    found: Mapping[str, str] | None = None,
    fields: Sequence[str] = FIELDS,
    id_col: str = "doc_id",
    group_col: str = "source",
    fanout: int = FANOUT,
) -> DataFrame:
    """One row per document with its place in the manifest and its check.

    ``found`` names, for fields that were read back from elsewhere, the columns
    with the values found there; they are checked against the recorded ones.
    Columns: doc_id; leaf, the record's hash; subroot and root, the hashes of
    its source and of everything; proof_sha256, a digest of all its siblings
    from bottom to top; folded_root, the root computed from the record as found
    and those siblings; verified, whether it equals the root.

    Sources come in the order of their UTF-8 bytes, null first. Any field may
    be null. Repeated rows are leaves of their own, and an empty table gives no
    row. Other columns play no part.
    """
    found = found or {}
    leaves = stable(
        docs.select(
            F.col(group_col).alias("group"),
            F.col(id_col).alias("doc_id"),
            record_hash(fields).alias("hash"),
            record_hash([found.get(f, f) for f in fields]).alias("now"),
        )
    )
    numbered = with_row_numbers(leaves, ["group", "doc_id", "hash"], "number")
    sources = numbered.groupBy("group").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("width"))
    same = numbered["group"].eqNullSafe(sources["group"])
    placed = numbered.join(sources, same).select(
        "tree", (F.col("number") - F.col("tree")).alias("place"), "width", "hash", F.struct("doc_id", "now").alias("row")
    )
    per_source = Trees(stable(placed), fanout)

    subroots = stable(per_source.tops())
    count = F.lit(subroots.count())
    over_all = Trees(
        with_row_numbers(subroots, ["tree"], "place").select(
            F.lit(0).alias("tree"), "place", count.alias("width"), "hash", F.struct(F.col("tree").alias("source")).alias("row")
        ),
        fanout,
    )
    top = over_all.tops().first()
    root = F.lit(top["hash"] if top else None).cast("string")
    start = docs.sparkSession.range(1).select(F.lit(0).alias("tree"), F.array().cast(NO_SIBLINGS).alias("path"))
    above = stable(
        over_all.paths(start).select(F.col("row.source").alias("tree"), F.col("hash").alias("subroot"), "path")
    )
    documents = per_source.paths(above.select("tree", "path")).join(above.select("tree", "subroot"), "tree")
    siblings = F.transform("path", lambda level: F.concat(level["before"], level["after"]))
    fold = F.aggregate("path", F.col("row.now"), lambda h, level: _hash(level["before"], h, level["after"]))
    return documents.select(
        "row.doc_id",
        F.col("hash").alias("leaf"),
        "subroot",
        root.alias("root"),
        _hash(siblings).alias("proof_sha256"),
        fold.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def dataset_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, each checked as it is."""
    return dataset_manifest(read_table(spark, data_dir, "documents", list(FIELDS)))
