"""Row numbers over a distributed sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from aroundtime.operators.numbering import with_row_numbers


def test_numbers_follow_the_order(spark):
    values = [None, None, *random.Random(1).sample(range(10_000), 3_000)]
    df = spark.createDataFrame([(v, f"t{v}") for v in values], "v int, t string").repartition(7)
    rows = with_row_numbers(df, [F.col("v").desc()]).collect()
    # Collected rows come partition by partition, so their order is the written one.
    assert [r["row_no"] for r in rows] == list(range(len(values)))
    assert [r["v"] for r in rows] == [*sorted((v for v in values if v is not None), reverse=True), None, None]
    assert all(r["t"] == f"t{r['v']}" for r in rows)


def test_no_task_numbers_everything(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # this small table would end up in one partition
    try:
        numbered = with_row_numbers(spark.range(0, 50_000, 1, 8).withColumn("k", F.hash("id")), ["k", "id"])
    finally:
        spark.conf.unset(coalesce)
    sizes = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 50_000
    assert with_row_numbers(spark.range(0), ["id"]).collect() == []
