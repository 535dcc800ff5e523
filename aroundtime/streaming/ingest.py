"""Loading landing bundles as they arrive, each bundle once.

A micro-batch of bundles fills several tables: typed orders, polls and status
rows, and a quarantine of rejected lines. Plain Parquet folders have no commit
over more than one of them, so every attempt writes its rows under a name of its
own, and the ledger, written last and as one file, says which attempts count.
Rows of an attempt that was cut short stay where they are and are never read; a
batch that is run again skips the bundles that the ledger already has.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aroundtime.plans.bundles import CONNECTIVITY, ORDERS, POLLING, load_member, member_counts, rejected_rows
from aroundtime.sources.archive import scan_bundles

# Tables that a bundle is loaded into.
LOADS = {"orders": ORDERS, "polling": POLLING, "connectivity_status": CONNECTIVITY}
REJECTED = "rejected"

_LEDGER = "path string, member string, accepted bigint, rejected bigint, attempt string"


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def _ledger(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(_LEDGER).parquet(f"{out}/ledger")


def _load_batch(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.dropDuplicates(["path"]).join(_ledger(spark, out).select("path"), "path", "left_anti")
        attempt = uuid.uuid4().hex
        scanned = scan_bundles(new).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, spec in LOADS.items():
                _write(load_member(scanned, spec, check=False), f"{out}/{name}/attempt={attempt}")
            _write(rejected_rows(scanned), f"{out}/{REJECTED}/attempt={attempt}")
            # A bundle without any wanted member is noted with none. One file,
            # so that the attempt counts as a whole or not at all.
            entries = new.select("path").join(member_counts(scanned), "path", "left")
            _write(entries.withColumn("attempt", F.lit(attempt)).coalesce(1), f"{out}/ledger")
        finally:
            scanned.unpersist()

    return handle


def start_bundle_ingest(bundles: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load a stream of bundles (path, content) into the tables below ``out``.

    A stopped job goes on where it was, without losing or repeating a row, at
    whatever point it stopped. A damaged bundle stops it with the bundle's name.
    """
    spark = bundles.sparkSession
    spark.createDataFrame([], _LEDGER).write.mode("ignore").parquet(f"{out}/ledger")
    writer = bundles.writeStream.foreachBatch(_load_batch(out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ledger(spark: SparkSession, out: str) -> DataFrame:
    """One row per loaded bundle and wanted member that it holds, with the
    number of its lines that were accepted and rejected."""
    return _ledger(spark, out).where("member is not null").drop("attempt")


def read_loaded(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Rows of ``orders``, ``polling``, ``connectivity_status`` or ``rejected``
    from all loaded bundles."""
    counted = _ledger(spark, out).select("attempt").distinct()
    return spark.read.parquet(f"{out}/{table}").join(counted, "attempt", "left_semi").drop("attempt")
