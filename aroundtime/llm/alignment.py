"""How the tokens of two vocabularies line up in the same texts.

A text is encoded twice, by a byte-level BPE vocabulary (A) and by a
sentencepiece one (B). Where tokens of both end at the same byte, the text
falls into groups that cover the same characters; within a group every A token
is linked to the B tokens whose bytes it shares. Counted over the whole corpus,
the links show which A tokens stand for a B token.

Texts stay in Arrow arrays from the token ids on: list offsets and parent
indices, cumulative sums for the byte at which each token ends, and joins of
those ends. Links are counted per block of texts first; Spark adds up the
blocks' tables.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aroundtime.config import checkpoint_root
from aroundtime.llm.bpe import default_vocabulary
from aroundtime.llm.textblocks import text_slices
from aroundtime.sources.tables import read_table

SPACE = "▁"  # stands for a space in sentencepiece pieces
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # as byte-level BPE splits


class BytePieces:
    """Vocabulary A: a byte-level BPE file of the tokenizers library."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        reserved = {t["content"] for t in config.get("added_tokens", [])}
        vocabulary = {p: i for p, i in config["model"]["vocab"].items() if p not in reserved}
        self.definition = definition
        # Single bytes come as printable characters: Latin-1 ones for
        # themselves, the others in order from U+0100 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        other = [b for b in range(256) if b not in plain]
        value = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}
        ranks = {bytes(map(value.__getitem__, piece)): i for piece, i in vocabulary.items()}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            pieces[i] = piece
        self.pieces = pa.array(pieces, pa.binary())

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """Token ids; reserved strings in a text are ordinary text."""
        return [self._encode(" " + text) for text in texts]

    def _encode(self, text: str) -> list[int]:
        try:
            return self.encoding.encode_ordinary(text)
        except BaseException as error:
            # A run of about a million spaces overflows the stack of the faster library.
            if type(error).__name__ != "PanicException":
                raise
            tokenizer = Tokenizer.from_str(self.definition)
            tokenizer.encode_special_tokens = True
            return tokenizer.encode(text, add_special_tokens=False).ids


class SentencePieces:
    """Vocabulary B: a sentencepiece model, which puts a space before a text."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            single = self.model.is_byte(i)
            pieces.append(bytes([int(piece[3:-1], 16)]) if single else piece.replace(SPACE, " ").encode())
        self.pieces = pa.array(pieces, pa.binary())

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return self.model.encode(list(texts), num_threads=1)


def _lists(flat: pa.Array, sizes: np.ndarray) -> pa.LargeListArray:
    """``flat`` cut into lists of the given sizes."""
    return pa.LargeListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int64()), flat)


def _joined(pieces: pa.Array, ids: pa.LargeListArray) -> pa.Array:
    parts = pa.LargeListArray.from_arrays(ids.offsets, pieces.take(ids.values).cast(pa.large_binary()))
    return pc.binary_join(parts, pa.scalar(b"", pa.large_binary()))


def _ends(pieces: pa.Array, ids: pa.LargeListArray) -> pa.Table:
    """Each token with its text's number and the byte of the text at which it ends."""
    doc = pc.list_parent_indices(ids)
    total = pc.cumulative_sum(pc.binary_length(pieces).take(ids.values).cast(pa.int64()))
    before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(ids.offsets[:-1])
    return pa.table({"doc": doc, "end": pc.subtract(total, before.take(doc)), "id": ids.values})


def _written(tokens: pa.Table, cut: np.ndarray) -> pa.Array:
    """The ids of each group with commas between them; ``cut`` marks its last token."""
    last = np.flatnonzero(cut)
    groups = _lists(tokens["id"].cast(pa.string()).combine_chunks(), np.diff(last, prepend=-1))
    return pc.binary_join(groups, ",")


def _counted(table: pa.Table, size: int) -> np.ndarray:
    """Rows of ``table`` for each of ``size`` texts."""
    found = table.group_by("doc").aggregate([([], "count_all")])
    out = np.zeros(size, dtype=np.int64)
    out[found["doc"].to_numpy()] = found["count_all"].to_numpy()
    return out


def align(texts: Sequence[str], a: BytePieces, b: SentencePieces) -> tuple[pa.Table, pa.Table]:
    """Two tables for a block of texts: one row per text with its counts, the
    digest of its groups and ``links`` (places in the other table), and one row
    per linked pair of ids, (a, b, n), with its number of links."""
    ids = []
    for vocabulary in (a, b):
        encoded = vocabulary.encode(texts)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(itertools.chain.from_iterable(encoded), np.int32, int(sizes.sum()))
        ids.append(_lists(pa.array(flat), sizes))
    wanted = pa.array([b" " + t.encode("utf-8", "surrogatepass") if t else None for t in texts], pa.large_binary())
    whole = [pc.equal(_joined(v.pieces, i), wanted) for v, i in zip((a, b), ids)]
    # Texts that a vocabulary does not give back unchanged have no tokens.
    usable = pc.fill_null(pc.and_(*whole), False)
    size = len(texts)
    tokens = []
    for vocabulary, i in zip((a, b), ids):
        table = _ends(vocabulary.pieces, i)
        tokens.append(table.filter(usable.take(table["doc"])))

    # Every end of a token closes one stretch of bytes that lies in a single
    # token of each side, so the stretches are the links.
    left, right = (t.append_column(side, t["id"]).drop_columns("id") for t, side in zip(tokens, "ab"))
    stretches = left.join(right, ["doc", "end"], join_type="full outer").sort_by([("doc", "ascending"), ("end", "ascending")])
    both = pc.and_(pc.is_valid(stretches["a"]), pc.is_valid(stretches["b"]))
    shared = stretches.filter(both).select(["doc", "end"])
    links = pa.table({"doc": stretches["doc"]} | {s: pc.fill_null_backward(stretches[s].combine_chunks()) for s in "ab"})

    key = pc.add(pc.multiply(links["a"].cast(pa.int64()), 1 << 32), links["b"].cast(pa.int64()))
    encoded = pc.dictionary_encode(key).combine_chunks() if len(links) else pa.array([], pa.int64()).dictionary_encode()
    encoded = encoded.chunk(0) if isinstance(encoded, pa.ChunkedArray) else encoded
    counts = pa.table({"place": encoded.indices}).group_by("place").aggregate([([], "count_all")]).sort_by("place")
    pairs = pa.table(
        {
            "a": pc.shift_right(encoded.dictionary, 32).cast(pa.int32()),
            "b": pc.bit_wise_and(encoded.dictionary, (1 << 32) - 1).cast(pa.int32()),
            "n": counts["count_all"],
        }
    )

    # Groups of ids as text: a token closes one where its end is shared.
    sides = []
    mark = shared.append_column("cut", pa.array(np.ones(len(shared), dtype=bool)))
    for table in tokens:
        ordered = table.append_column("row", pa.array(np.arange(len(table)))).join(mark, ["doc", "end"]).sort_by("row")
        sides.append(_written(ordered, pc.is_valid(ordered["cut"]).to_numpy()))
    n_groups, n_links = _counted(shared, size), _counted(links, size)
    written = pc.binary_join(_lists(pc.binary_join_element_wise(*sides, "|"), n_groups), ";")
    digests = [hashlib.sha256(g.as_buffer()).hexdigest() if n else "" for g, n in zip(written, n_groups)]
    return (
        pa.table(
            {
                "n_a": _counted(tokens[0], size),
                "n_b": _counted(tokens[1], size),
                "n_groups": n_groups,
                "n_links": n_links,
                "groups_sha256": digests,
                "links": _lists(encoded.indices.cast(pa.int32()), n_links).cast(pa.list_(pa.int32())),
            }
        ),
        pairs,
    )


_DOC = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<int>"
_PAIR = "struct<a:int,b:int,n:long>"


def _aligned(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Rows of texts, and one row per block of texts with its linked pairs."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = BytePieces(shared.value[0]), SentencePieces(shared.value[1])
        block = TaskContext.get().partitionId() << 32
        pair = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for part in text_slices(texts):
                rows, pairs = align(texts[part], a, b)
                block += 1
                rows = rows.add_column(0, "doc_id", batch["doc_id"][part.start : part.stop])
                rows = rows.add_column(0, "block", pa.array(np.full(len(rows), block)))
                rows = rows.append_column("pairs", pa.nulls(len(rows), pair))
                yield from rows.combine_chunks().to_batches()
                values = pa.StructArray.from_arrays([c.combine_chunks() for c in pairs.columns], pairs.column_names)
                head = {"block": pa.array([block]), "pairs": _lists(values, np.array([len(values)])).cast(pair)}
                yield pa.RecordBatch.from_arrays(
                    [head[f.name] if f.name in head else pa.nulls(1, f.type) for f in rows.schema], schema=rows.schema
                )

    return docs.select("doc_id", "text").mapInArrow(run, f"block long, {_DOC}, pairs array<{_PAIR}>")


def _summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the corpus-wide counts of each text's links. The row with a
    block's counts comes ahead of the block's texts."""
    count = best = None
    for batch in batches:
        heads = set(np.flatnonzero(pc.is_valid(batch["counts"]).to_numpy(zero_copy_only=False)).tolist())
        for start, end in itertools.pairwise(sorted({0, *heads, len(batch)})):
            if start in heads:
                found = batch["counts"][start].values.flatten()
                count, best = found[1], found[2].cast(pa.int64())
                start += 1
            if start == end:
                continue
            rows = batch.slice(start, end - start)
            links = rows["links"]
            flat, doc = links.flatten(), pc.list_parent_indices(links)
            values = pa.table({"doc": doc, "count": count.take(flat), "best": best.take(flat)})
            sums = values.group_by("doc").aggregate([("count", "sum"), ("best", "sum")])
            out = np.zeros((2, len(rows)), dtype=np.int64)
            out[:, sums["doc"].to_numpy()] = sums["count_sum"].to_numpy(), sums["best_sum"].to_numpy()
            kept = [rows[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(out[1]), pa.array(out[0]), rows["groups_sha256"]],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )


def align_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) with the alignment of
    its tokens.

    Both sides encode a space and the text. Columns: doc_id; n_a and n_b,
    tokens; n_groups, stretches of text after which tokens of both sides end;
    n_links, pairs of an A and a B token with bytes in common; n_best, links of
    a pair of ids that is the most frequent one in the corpus for its B id, ties
    included; count_sum, how often the ids of each link are linked in the
    corpus, summed over the links; groups_sha256, a digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that one side does not give back byte for
    byte, has no tokens: zeros and an empty digest. Repeated rows count each
    time, other columns play no part, and an empty table gives no row.
    """
    # Parquet packs the links, small numbers, far closer than a checkpoint.
    folder = f"{checkpoint_root(docs.sparkSession)}/aligned-{uuid.uuid4().hex}"
    _aligned(docs, definition, model).write.parquet(folder)
    aligned = docs.sparkSession.read.parquet(folder)
    pairs = aligned.where("pairs is not null").select("block", F.posexplode("pairs").alias("place", "pair"))
    pairs = pairs.select("block", "place", "pair.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    # At most as many rows per B id as vocabulary A has entries.
    highest = F.max("count").over(Window.partitionBy("b"))
    totals = totals.withColumn("best", F.col("count") == highest)
    counts = (
        pairs.join(totals, ["a", "b"])
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("counts"))
    )
    texts = aligned.where("doc_id is not null or pairs is null").drop("pairs")
    together = texts.unionByName(counts, allowMissingColumns=True).repartition("block")
    return together.sortWithinPartitions("block", F.col("counts").isNull()).drop("block").mapInArrow(
        _summed,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )


def align_tokens_job(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None, pieces: str | None = None
) -> DataFrame:
    """Token alignment of all documents, for the vocabulary files given or
    those in TOKENIZER_DIR (byte_bpe_50k.json and piece_bpe_32k.model)."""
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as f:
        definition = f.read()
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return align_tokens(read_table(spark, data_dir, "documents", ["doc_id", "text"]), definition, model)
