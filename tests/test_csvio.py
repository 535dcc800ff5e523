"""CSV reading and writing: null tokens, integer spellings, microseconds."""

from __future__ import annotations

import pytest


def test_report_and_bundle_writers(spark, data_root, tmp_path):
    from aroundtime.plans.bundles import load_bundles_to_tables
    from aroundtime.plans.report import write_order_context_report

    data_dir = f"{data_root}/sf0.001"
    out = str(tmp_path / "report")
    write_order_context_report(spark, data_dir, out)
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(out)
    assert back.count() == spark.read.parquet(f"{data_dir}/dispatches.parquet").select("order_id").distinct().count()
    assert any(c.startswith("error_1h_before_") for c in back.columns)

    tables = str(tmp_path / "bundles")
    load_bundles_to_tables(spark, data_dir, tables)
    loaded = sum(spark.read.parquet(f"{tables}/{t}").count() for t in ("orders", "polling", "connectivity_status"))
    rejected = spark.read.parquet(f"{tables}/rejected").count()
    manifest = spark.read.parquet(f"{tables}/manifest").agg({"data_lines": "sum"}).first()[0]
    assert loaded + rejected == manifest
