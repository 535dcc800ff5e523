"""Documents that share most of their word n-grams.

Two texts are linked when the Jaccard similarity of their sets of five-word
runs is at least 0.8. Candidates come from a MinHash LSH forest: every text
gets a label of hash minima in each of several prefix tries, and texts that
share a trie prefix are candidates. The prefixes are shortened until links at
the threshold are found with the wanted recall; every link is then verified on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.config import stable
from aroundtime.llm.groups import comparable, in_block_pairs, roots, shared_counts, sorted_units
from aroundtime.llm.textblocks import mixed, ngram_hashes, word_blocks
from aroundtime.operators.components import connected_components
from aroundtime.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
TREES = 16
LABEL = 8  # hash minima in a trie label
BLOCK_ROWS = 1024  # members of a group that are compared in one task
ROW_NGRAMS = 500  # a longer text counts as several members
# Texts that share a prefix are compared by their sketches of TREES x LABEL
# minima first. Their estimate of the similarity has a standard deviation of
# 0.035 at 0.8, so that a link falls below this margin once in 100,000 times.
SKETCH_MARGIN = 0.15


def prefix_length(similarity: float, recall: float, trees: int = TREES, longest: int = LABEL) -> int:
    """The longest trie prefix at which two texts of this similarity share
    one in some tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def hash_minima(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the n-grams."""
    low = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        part = short[start : start + 1024]
        np.minimum(low, (factors[:, None] * part[None, :] + offsets[:, None]).min(axis=1), out=low)
    return low


def _sign(words: int, prefix: int):
    """Task function: a content hash, trie prefixes and a sketch per text."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng(7)
        factors = random.integers(0, 1 << 31, TREES * LABEL, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        offsets = random.integers(0, 1 << 32, TREES * LABEL, dtype=np.uint32)
        tree = np.arange(TREES, dtype=np.uint64)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for part, block in word_blocks(texts):
                rows = []
                for k in range(len(block.first) - 1):
                    hashes = block.hashes[block.first[k] : block.first[k + 1]]
                    if not len(hashes):
                        rows.append((None, None, None, None, None))
                        continue
                    minima = hash_minima(ngram_hashes(hashes, words), factors, offsets)
                    label = tree.copy()
                    for column in minima.reshape(TREES, LABEL)[:, :prefix].T:
                        label = mixed(label * np.uint64(31) + column)
                    place = np.arange(1, len(hashes) + 1, dtype=np.uint64)
                    same = [int(mixed(hashes * np.uint64(2 * s + 1) + place).sum()) for s in (0, 1)]
                    sketch = (minima * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
                    rows.append((*(np.array(same, np.uint64).view(np.int64)), label.view(np.int64), sketch.tobytes(), len(hashes)))
                out = pd.DataFrame(rows, columns=["same_1", "same_2", "labels", "sketch", "words"])
                out = out.astype({"same_1": "Int64", "same_2": "Int64", "words": "Int64"})
                out.insert(0, "doc_id", batch["doc_id"].to_numpy()[part])
                yield out

    return run


def _links(batches: Iterable[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """Candidate links of each unit, as stars around their first text."""
    for unit in sorted_units(batches):
        sketch = np.frombuffer(b"".join(unit["sketch"]), dtype=np.uint8).reshape(len(unit), -1)
        alike = np.zeros((len(unit), len(unit)), dtype=bool)
        step = max(1, 4_000_000 // sketch.size)
        for i in range(0, len(unit), step):
            alike[i : i + step] = (sketch[i : i + step, None] == sketch[None]).mean(axis=2) >= least
        root = roots(alike & comparable(unit))
        ids = unit["text_id"].to_numpy()
        moved = root != np.arange(len(root))
        if moved.any():
            yield pd.DataFrame({"src": ids[moved], "dst": ids[root[moved]]})


def _shingle_sets(batches: Iterable[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part, block in word_blocks(batch["text"].tolist()):
            sets = [
                np.unique(ngram_hashes(block.hashes[a:b], words)).tobytes()
                for a, b in zip(block.first[:-1], block.first[1:])
            ]
            yield batch.iloc[part].drop(columns="text").assign(shingles=sets)


def _verified(batches: Iterable[pd.DataFrame], similarity: float) -> Iterator[pd.DataFrame]:
    """Exact links within each unit: per text, how many texts and documents it
    is linked to, and the first text it reaches."""
    for unit in sorted_units(batches):
        sets = [np.frombuffer(s, dtype=np.uint64) for s in unit["shingles"]]
        size = np.array([len(s) for s in sets], dtype=np.float64)
        shared, linked = shared_counts(sets), comparable(unit)
        ids, copies = unit["text_id"].to_numpy(), unit["copies"].to_numpy()
        docs = np.zeros(len(sets), dtype=np.int64)
        for i in range(0, len(sets), 128):  # a strip at a time, to hold few large matrices
            rows = slice(i, i + 128)
            common = shared[rows].astype(np.float64)
            linked[rows] &= common >= similarity * (size[rows, None] + size - common) - 1e-6
            docs[rows] = linked[rows] @ copies
        yield pd.DataFrame({"src": ids, "dst": ids[roots(linked)], "texts": linked.sum(axis=1), "docs": docs})


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = WORDS,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """One row per document with the group of near-duplicates it belongs to.

    Columns: doc_id; class_id, the smallest id among all documents connected
    by links; links, the number of other documents (copies included) that are
    at least ``similarity`` alike; linked_texts, the number of texts among
    them that differ from this one. Words are runs of letters and digits in
    lower case. Documents with the same words are copies and take part as one
    text. A text of fewer than ``words`` words counts as one n-gram; a null
    text or one without any word is linked to nothing. An empty table gives
    no row; other columns of ``docs`` play no part.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = stable(
        source.mapInPandas(
            _sign(words, prefix_length(similarity, recall)),
            "doc_id long, same_1 long, same_2 long, labels array<long>, sketch binary, words long",
        )
    )
    texts = stable(
        signed.where("same_1 is not null")
        .groupBy("same_1", "same_2")
        .agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies"), F.max("words").alias("words"))
    )
    unique = signed.join(texts.select("text_id"), F.col("doc_id") == F.col("text_id"), "left_semi")

    # Texts under one trie prefix; prefixes with the same texts count once.
    labels = unique.select(F.col("doc_id").alias("text_id"), F.explode("labels").alias("label"))
    prefixes = (
        labels.groupBy("label")
        .agg(F.count(F.lit(1)).alias("size"), F.expr("bit_xor(xxhash64(text_id))").alias("_set"))
        .where("size > 1")
        .groupBy("size", "_set")
        .agg(F.min("label").alias("label"))
        .drop("_set")
    )
    members = labels.join(prefixes, "label").join(
        unique.select(F.col("doc_id").alias("text_id"), "sketch"), "text_id"
    )
    least = similarity - SKETCH_MARGIN
    candidates = in_block_pairs(members, "label", "text_id", "size", block_rows).mapInPandas(
        lambda batches: _links(batches, least), "src long, dst long"
    )
    near = stable(connected_components(candidates).select(F.col("v").alias("text_id"), F.col("label").alias("near")))

    # All texts of a candidate group are compared on their full n-gram sets.
    grouped = near.join(texts.select("text_id", "copies", "words"), "text_id")
    members = F.greatest(F.lit(1), F.ceil(F.col("words") / ROW_NGRAMS))
    sizes = near.join(texts, "text_id").groupBy("near").agg(F.sum(members).alias("size"))
    placed = grouped.join(sizes, "near").drop("words")
    sets = placed.join(source, F.col("text_id") == F.col("doc_id")).drop("doc_id").mapInPandas(
        lambda batches: _shingle_sets(batches, words),
        "text_id long, near long, size long, copies long, shingles binary",
    )
    compared = stable(
        in_block_pairs(sets, "near", "text_id", "size", block_rows).mapInPandas(
            lambda batches: _verified(batches, similarity), "src long, dst long, texts long, docs long"
        )
    )
    counts = compared.groupBy(F.col("src").alias("text_id")).agg(F.sum("texts").alias("texts"), F.sum("docs").alias("docs"))
    classes = connected_components(compared).withColumnRenamed("v", "text_id")
    found = texts.join(counts, "text_id", "left").join(classes, "text_id", "left")
    none = F.lit(0).cast("long")
    return signed.select("doc_id", "same_1", "same_2").join(found, ["same_1", "same_2"], "left").select(
        "doc_id",
        F.coalesce("label", "text_id", "doc_id").alias("class_id"),
        (F.coalesce("docs", none) + F.coalesce(F.col("copies") - 1, none)).alias("links"),
        F.coalesce("texts", none).alias("linked_texts"),
    )


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
