"""From raw documents to training tokens, in five stages.

``STAGES`` lists them in order. Each takes (spark, docs, data_dir) with ``docs``
as the stage before it left them; ``run`` writes every stage's result below the
checkpoint folder and reads it again, so a failure costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.config import checkpoint_root
from aroundtime.llm.bpe import default_vocabulary, read_definition, round_trip
from aroundtime.llm.decontamination import find_leaks
from aroundtime.llm.repeated_lines import remove_repeated_lines
from aroundtime.llm.similar_documents import similar_documents
from aroundtime.llm.toxicity import fit_on, score_toxicity
from aroundtime.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject. It learns from
    the labelled documents."""
    model = fit_on(docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))
    rejected = score_toxicity(docs, model).where("predicted = 1").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one. A document
    that had nothing else goes."""
    cleaned = remove_repeated_lines(docs).where(F.expr("removed_chunks = 0") | F.col("text").rlike(r"\S"))
    rest = docs.drop("text", "n_chars")
    with_text = rest.join(cleaned.select("doc_id", "text"), "doc_id")
    return with_text.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    kept = similar_documents(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document (packed little-endian 32-bit integers), their
    number, and the text that they decode to."""
    decoded = round_trip(docs, read_definition(default_vocabulary()))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated passages", drop_repeated_passages),
    ("similar documents", drop_similar),
    ("benchmark leaks", drop_leaked),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
