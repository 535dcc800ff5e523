"""Exact duplicates of documents, with a Bloom filter ahead of the shuffle.

Most documents of a corpus are unique. The first pass over the text digests
sets filter bits that more than one row hits; the second tests every row
against them. Only rows that may have a copy are shuffled by digest; all
others are known to be alone and go straight to the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.config import stable
from aroundtime.sources.tables import read_table

# White space that does not count when texts are compared: U+0020 and
# U+0009 to U+000D.
IGNORED = " \t\n\x0b\x0c\r"

FILTER_BITS_PER_ROW = 16
# The filter is broadcast; 2^28 bits are 32 MB. Beyond that many rows more of
# them pass the filter and are shuffled, with the same result.
MAX_FILTER_BITS = 1 << 28
PAGE_BITS = 32_768  # of one bitmap aggregate


def _repeated_bits(rows: DataFrame, positions: list[Column]) -> DataFrame:
    """Bitmap pages (page, bits) of the positions that two or more rows hit."""
    hits = rows.select(F.explode(F.array(*positions)).alias("_bit"))
    repeated = hits.groupBy("_bit").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return repeated.groupBy(F.expr(f"_bit div {PAGE_BITS}").alias("_page")).agg(
        F.bitmap_construct_agg(F.col("_bit") % PAGE_BITS).alias("_bits")
    )


def _with_test(rows: DataFrame, pages: DataFrame, position: Column, name: str) -> DataFrame:
    """Add whether the filter has the bit at ``position``."""
    probed = rows.withColumn("_bit", position).withColumn("_page", F.expr(f"_bit div {PAGE_BITS}"))
    byte = f"conv(hex(substring(_bits, cast(_bit % {PAGE_BITS} div 8 as int) + 1, 1)), 16, 10)"
    return (
        probed.join(F.broadcast(pages), "_page", "left")
        .withColumn(name, F.expr(f"coalesce(getbit(cast({byte} as int), cast(_bit % 8 as int)), 0) = 1"))
        .drop("_bit", "_page", "_bits")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal when they are identical after deleting the characters in
    ``IGNORED``; a null text counts as empty, and all empty texts are equal.
    The row with the most characters in its original text stays, of those the
    one with the smallest id. Columns: doc_id, keep_id, group_size, kept,
    text_sha256 (of the text that was compared). An empty table gives no row;
    other columns of ``docs`` play no part.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stable(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.sha2(F.translate(text, IGNORED, ""), 256).alias("text_sha256"),
            F.length(text).cast("long").alias("_chars"),
        )
    )
    wanted = max(PAGE_BITS, FILTER_BITS_PER_ROW * rows.count())
    bits = min(MAX_FILTER_BITS, 1 << (wanted - 1).bit_length())
    positions = [F.pmod(F.xxhash64("text_sha256", F.lit(k)), F.lit(bits)) for k in range(2)]
    pages = _repeated_bits(rows, positions)
    tested = _with_test(_with_test(rows, pages, positions[0], "_first"), pages, positions[1], "_second")
    maybe = F.col("_first") & F.col("_second")

    alone = tested.where(~maybe).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    shared = tested.where(maybe)
    groups = shared.groupBy("text_sha256").agg(
        F.min(F.struct(-F.col("_chars"), F.col("doc_id").alias("id")))["id"].alias("keep_id"),
        F.count(F.lit(1)).alias("group_size"),
    )
    grouped = shared.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
