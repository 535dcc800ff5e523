"""Landing bundles built in memory: odd members, unsafe paths, dirty CSV.

All archive contents are made up for the test.
"""

from __future__ import annotations

import io
import os
import tarfile

import pytest
from pyspark.sql import functions as F

from aroundtime.plans.bundles import CONNECTIVITY, ORDERS, POLLING, bundle_report, load_member, manifest, rejected_rows
from aroundtime.sources.archive import csv_fields, member_lines, scan_bundles, split_lines
from aroundtime.sources.tables import MissingInputError


def _tar(members: dict[str, bytes], dirs=()) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for d in dirs:
            info = tarfile.TarInfo(d)
            info.type = tarfile.DIRTYPE
            tar.addfile(info)
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


ORDERS_A = "\ufeff,order_id,device_id,order_creation_time,channel\r\n0,1,A,2024-01-01 12:00:00,app\r\n1,2,A,2024-01-01T12:02:00,web\r\n2,x,A,2024-01-01 12:00:00,app\r\n3,,B,2024-01-01 12:00:00,app\r\n"
POLLING_A = ",device_id,creation_time,status_code,error_code\n0,A,2024-01-01 11:59:00,200.0,\n1,A,2024-01-01 12:01:00,500,HTTP_ERROR\n2,A,not a time,200,\n3,A,2024-01-01 12:01:30,200\n4,A,2024-01-01 12:00:00,NA,NA\n"
STATUS_A = ",device_id,creation_time,status\n0,A,2024-01-01 11:00:00,ONLINE\n"
# reordered columns, no index column, a second copy of order 1
ORDERS_B = "device_id,order_creation_time,order_id\nA,2024-01-01 12:00:00,1\n"
POLLING_B = "creation_time,device_id,error_code,status_code\n2024-01-01 12:02:00.123456,A,,200\n"


@pytest.fixture(scope="module")
def bundles(spark):
    a = _tar(
        {
            "dataset/orders.csv": ORDERS_A.encode(),
            "dataset/polling.csv": POLLING_A.encode(),
            "dataset/connectivity_status.csv": STATUS_A.encode(),
            "dataset/README.txt": b"hello",
            "../dataset/orders.csv": b"evil,1\n",
            "__MACOSX/dataset/._orders.csv": b"junk",
        },
        dirs=["dataset"],
    )
    b = _tar({"dataset/polling.csv": POLLING_B.encode(), "dataset/orders.csv": ORDERS_B.encode()})
    rows = [("landing/a.tar.gz", len(a), bytearray(a)), ("landing/b.tar.gz", len(b), bytearray(b))]
    df = spark.createDataFrame(rows, "path string, length long, content binary")
    return df, scan_bundles(df).cache()


def test_split_lines_handles_bom_crlf_and_final_newline():
    assert split_lines("\ufeffa,b\r\n1,2\r\n".encode()) == ["a,b", "1,2"]
    assert split_lines(b"a\n\nb") == ["a", "", "b"]


def test_member_lines_skip_unsafe_and_stray_members(bundles, tmp_path):
    _, scanned = bundles
    before = set(os.listdir(tmp_path))
    lines = member_lines(scanned).collect()
    members = {r["member"] for r in lines}
    assert members == {"dataset/orders.csv", "dataset/polling.csv", "dataset/connectivity_status.csv"}
    first = [r for r in lines if r["path"] == "landing/a.tar.gz" and r["member"] == "dataset/orders.csv" and r["line_no"] == 1]
    assert first[0]["line"] == ",order_id,device_id,order_creation_time,channel"
    assert len([r for r in lines if r["path"] == "landing/a.tar.gz" and r["member"] == "dataset/orders.csv"]) == 5
    assert set(os.listdir(tmp_path)) == before


def test_loads_bind_by_name_and_quarantine(bundles):
    _, scanned = bundles
    orders = {(r["path"], r["line_no"]): r for r in load_member(scanned, ORDERS).collect()}
    assert orders[("landing/a.tar.gz", 2)]["order_id"] == 1
    assert orders[("landing/a.tar.gz", 2)]["channel"] == "app"
    assert orders[("landing/a.tar.gz", 3)]["order_creation_time"].minute == 2
    assert orders[("landing/b.tar.gz", 2)]["seq"] is None
    assert orders[("landing/b.tar.gz", 2)]["channel"] is None
    polls = {(r["path"], r["line_no"]): r for r in load_member(scanned, POLLING).collect()}
    assert polls[("landing/a.tar.gz", 2)]["status_code"] == 200
    assert polls[("landing/a.tar.gz", 6)]["error_code"] is None
    assert polls[("landing/a.tar.gz", 6)]["status_code"] is None
    assert polls[("landing/b.tar.gz", 2)]["creation_time"].microsecond == 123456
    reasons = {(r["member"], r["line_no"]): r["reason"] for r in rejected_rows(scanned).collect()}
    assert reasons == {
        ("dataset/orders.csv", 4): "bad_number",
        ("dataset/orders.csv", 5): "null_order_id",
        ("dataset/polling.csv", 4): "bad_time",
        ("dataset/polling.csv", 5): "field_count",
    }
    status = load_member(scanned, CONNECTIVITY).collect()
    assert len(status) == 1


def test_every_data_line_lands_once(bundles):
    _, scanned = bundles
    data = scanned.where(F.col("line_no") > 1).count()
    loaded = sum(load_member(scanned, s).count() for s in (ORDERS, POLLING, CONNECTIVITY))
    assert loaded + rejected_rows(scanned).count() == data


def test_manifest(bundles):
    df, scanned = bundles
    rows = {r["path"]: r for r in manifest(df, scanned).collect()}
    a, b = rows["landing/a.tar.gz"], rows["landing/b.tar.gz"]
    assert a["missing"] == [] and b["missing"] == ["dataset/connectivity_status.csv"]
    assert "../dataset/orders.csv" in a["ignored"] and "dataset/README.txt" in a["ignored"]
    assert "dataset" not in a["ignored"]
    assert a["rejected"] == 4 and a["data_lines"] == 10


def test_bundle_report_takes_first_copy_of_an_order(bundles):
    _, scanned = bundles
    rows = {r["order_id"]: r for r in bundle_report(scanned).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["channel"] == "app"
    assert rows[1]["polls_3m_before"] == 2
    assert rows[1]["connectivity_status"] == "ONLINE"


def test_missing_member_is_named(spark):
    only = _tar({"dataset/orders.csv": ORDERS_B.encode()})
    df = spark.createDataFrame([("p", len(only), bytearray(only))], "path string, length long, content binary")
    with pytest.raises(MissingInputError, match="dataset/polling.csv"):
        load_member(scan_bundles(df), POLLING)


def test_fields_of_any_line():
    assert csv_fields('a,"b,""c""",') == ["a", 'b,"c"', ""]
    assert csv_fields("a\rb,c") == ["a\rb", "c"]
    assert csv_fields('"a\rb"x,,"') == ["a\rbx", "", '"']
    assert csv_fields("x" * 200_000 + ",y") == ["x" * 200_000, "y"]


def test_a_damaged_bundle_fails_by_name(spark, data_root):
    bundles = spark.read.parquet(f"{data_root}/sf0.01/bundles.parquet")
    half = bundles.withColumn("content", F.expr("substring(content, 1, cast(length / 2 as int))"))
    name = half.orderBy("path").first()["path"]
    with pytest.raises(Exception, match=f"bundle {name} is damaged"):
        scan_bundles(half.where(F.col("path") == name)).count()
    kept = scan_bundles(half, skip_damaged=True).where("entry_type = 'unreadable'")
    assert kept.count() == half.count()
