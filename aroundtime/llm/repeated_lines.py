"""Removal of passages that repeat across a corpus.

Passages are stretches of whole lines, found in two ways. From every line, and
back from every line, the shortest run that reaches ``PASSAGE_WORDS`` words is
one: together they cover any longer passage to its last line, whatever stands
around it. Shorter passages are found as chunks: a rolling hash over the last
line hashes picks where a text is cut, mostly alike wherever a passage stands.
Of each passage that occurs more than once, byte for byte, the first occurrence
stays and the others go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.config import stable
from aroundtime.sources.tables import read_table

WINDOW = 2  # lines under the rolling hash
LEAST_LINES = 2
CUT_ODDS = 2  # from LEAST_LINES on, one in CUT_ODDS lines ends its chunk
# Lines with this many words are a passage wherever they stand. One line that
# has them forms a chunk alone.
PASSAGE_WORDS = 50
# Shorter chunks repeat by chance (headings, set phrases) and are kept.
LEAST_WORDS = 10
# The occurrences of a passage are spread over this many parts in joins, as one
# passage can stand in a large share of all documents. A long has a bit for each.
PARTS = 64

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def line_chunks(text: str) -> list[str]:
    """The text cut into chunks of whole lines; joined by line feeds they
    give the text again."""
    lines = text.split("\n")
    chunks, start, rolling = [], 0, 0
    hashes = [xxhash.xxh3_64_intdigest(line) for line in lines]
    expired = pow(_BASE, WINDOW, 1 << 64)
    for i, line in enumerate(lines):
        rolling = rolling * _BASE + hashes[i]
        if i >= WINDOW:
            rolling -= hashes[i - WINDOW] * expired
        rolling &= _MASK
        if line.count(" ") + 1 >= PASSAGE_WORDS:
            if i > start:
                chunks.append("\n".join(lines[start:i]))
            chunks.append(line)
            start = i + 1
        elif i - start + 1 >= LEAST_LINES and (rolling >> 32) % CUT_ODDS == 0 and i + 2 < len(lines):
            chunks.append("\n".join(lines[start : i + 1]))
            start = i + 1
    if start < len(lines):
        chunks.append("\n".join(lines[start:]))
    return chunks


def removable(chunk: str) -> bool:
    """Whether the chunk is a passage: several lines, or one long line."""
    words = chunk.count(" ") + chunk.count("\n") + 1
    return words >= PASSAGE_WORDS or ("\n" in chunk.strip("\n") and words >= LEAST_WORDS)


def _runs(lines: list[str]) -> Iterator[tuple[int, int]]:
    """First and last line of the shortest runs with ``PASSAGE_WORDS`` words
    from each line on and up to each line. Blank lines neither count nor begin
    or end a run."""
    filled = [(i, line.count(" ") + 1) for i, line in enumerate(lines) if line.strip()]
    end = words = 0
    for i, count in filled:
        while words < PASSAGE_WORDS and end < len(filled):
            words += filled[end][1]
            end += 1
        if words < PASSAGE_WORDS:
            break
        yield i, filled[end - 1][0]
        words -= count
    start = words = 0
    for i, count in filled:
        words += count
        while words - filled[start][1] >= PASSAGE_WORDS:
            words -= filled[start][1]
            start += 1
        if words >= PASSAGE_WORDS:
            yield filled[start][0], i


def passages(text: str) -> dict[tuple[int, int], str]:
    """The text's passages by their first and last line. They overlap."""
    lines = text.split("\n")
    found, first = {}, 0
    for chunk in line_chunks(text):
        last = first + chunk.count("\n")
        if removable(chunk):
            found[first, last] = chunk
        first = last + 1
    for first, last in _runs(lines):
        if (first, last) not in found:
            found[first, last] = "\n".join(lines[first : last + 1])
    return found


def _hash(passage: str) -> tuple[int, int]:
    high, low = divmod(xxhash.xxh3_128_intdigest(passage), 1 << 64)
    return high - (1 << 63), low - (1 << 63)


def _passage_hashes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (doc, first, last, *_hash(passage))
            for doc, text in zip(batch["doc_id"], batch["text"])
            for (first, last), passage in passages(text).items()
        ]
        yield pd.DataFrame(rows, columns=["doc_id", "first", "last", "hash", "hash2"])


def _passage_texts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The passages at ``places`` of each text (null: none)."""
    for batch in batches:
        rows = []
        for text, places in zip(batch["text"], batch["places"]):
            if places is None:
                continue
            lines = text.split("\n")
            found = ("\n".join(lines[first : last + 1]) for first, last in places)
            rows += [(*_hash(passage), passage) for passage in found]
        yield pd.DataFrame(rows, columns=["hash", "hash2", "passage"])


def without(text: str, places: Iterable[tuple[int, int]]) -> tuple[str, int]:
    """The text without the lines at ``places`` and the blank lines after them,
    and the number of its chunks that lost lines."""
    lines = text.split("\n")
    gone = {i for first, last in places for i in range(first, last + 1)}
    for i, line in enumerate(lines):
        if i - 1 in gone and not line.strip():
            gone.add(i)
    chunks = [k for k, chunk in enumerate(line_chunks(text)) for _ in range(chunk.count("\n") + 1)]
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), len({chunks[i] for i in gone})


def _without(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text without its passages at ``places`` (null: none)."""
    for batch in batches:
        rows = [
            (text, 0) if places is None else without(text, places)
            for text, places in zip(batch["text"], batch["places"])
        ]
        left = pd.DataFrame(rows, columns=["text", "removed_chunks"])
        yield left.assign(doc_id=batch["doc_id"].to_numpy())


def _part() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")


def _parts_met() -> Column:
    """Aggregate: a bit for each part that has rows."""
    return F.bit_or(F.expr("shiftleft(1L, _part)"))


def _each_part(bits: str) -> Column:
    return F.explode(F.expr(f"filter(sequence(0, {PARTS - 1}), p -> getbit({bits}, p) = 1)"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the text that is left when passages found earlier
    in the corpus are removed.

    Columns: doc_id, text, removed_chunks (how many chunks lost lines). Of
    equal passages the one in the document with the smallest id stays, within
    a document the first; so a copy of a whole document is left with little or
    no text. Lines that two documents share with fewer than ``PASSAGE_WORDS``
    words in a row go only if they form a chunk in both; a single one, or
    fewer than ``LEAST_WORDS`` words, always stays. A null text stays null. An
    empty table gives no row; other columns of ``docs`` play no part.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    hashes = (
        source.where("text is not null")
        .mapInPandas(_passage_hashes, "doc_id long, first int, last int, hash long, hash2 long")
        .withColumn("_part", _part())
    )
    repeated = (
        hashes.groupBy("hash")
        .agg(F.count(F.lit(1)).alias("_n"), _parts_met().alias("_parts"))
        .where("_n > 1")
        .select("hash", _each_part("_parts").alias("_part"))
    )
    suspects = stable(hashes.join(repeated, ["hash", "_part"]))
    places = F.collect_list(F.array("first", "last")).alias("places")

    # Texts are compared here, byte for byte: a hash must stand for one only.
    # This join keeps every document, like the last one, so that Spark shuffles
    # the texts once for both.
    key = ["hash", "hash2"]
    ambiguous = (
        source.join(suspects.groupBy("doc_id").agg(places), "doc_id", "left")
        .mapInPandas(_passage_texts, "hash long, hash2 long, passage string")
        .distinct()
        .groupBy(key)
        .count()
        .where("count > 1")
    )
    kept = (
        suspects.groupBy(key)
        .agg(F.min(F.struct("doc_id", "last")).alias("kept"), _parts_met().alias("_parts"))
        .select(*key, "kept", _each_part("_parts").alias("_part"))
    )
    # An occurrence that overlaps the first one is part of what stays.
    surplus = (
        suspects.join(kept, [*key, "_part"])
        .where("doc_id != kept.doc_id or first > kept.last")
        .join(F.broadcast(ambiguous), key, "left_anti")
        .groupBy("doc_id")
        .agg(places)
    )
    return source.join(surplus, "doc_id", "left").mapInPandas(_without, "doc_id long, text string, removed_chunks int")


def remove_repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_repeated_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
