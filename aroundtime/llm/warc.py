"""Web archives (WARC) with an index of their records.

Tasks write compressed archives, one gzip member per record, and return an
index row for each: archive, offset, length, URL and digest. Records are read
through the index: the wanted byte ranges of an archive are sorted, near ones
are merged into one read. Only what the index names counts, so archives left
by a lost task do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.config import checkpoint_root, stable
from aroundtime.sources.tables import read_table

GAP = 64 << 10  # bytes between records that are read along rather than skipped
READ = 8 << 20  # bytes of one read, unless a record is longer
ARCHIVE = 256 << 20  # bytes after which a new archive begins
SPAN = 128 << 20  # bytes of an archive that one task reads
PAGE = "urn:page:"
INDEX = "page_id long, url string, record_type string, digest string, archive string, offset long, length long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record. A revisit has the response's HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{PAGE}{page}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("Content-Type", "application/http; msgtype=response"),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Length", len(block)),
    ]
    if url is not None:
        fields.insert(1, ("WARC-Target-URI", re.sub(r"[\x00-\x20%\x7f]", lambda m: quote(m[0]) if m[0] != "%" else "%", url)))
    if refers_to is not None:
        fields.append(("WARC-Refers-To", f"<{PAGE}{refers_to}>"))
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record that ``warc_record`` wrote, with its payload
    (empty for a revisit) and the length of the full payload."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    return {
        "page_id": int(fields["WARC-Record-ID"].strip("<>").removeprefix(PAGE)),
        "url": unquote(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None,
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["WARC-Refers-To"].strip("<>").removeprefix(PAGE)) if "WARC-Refers-To" in fields else None,
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": payload,
    }


def _write(batches: Iterable[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    """Index rows, each archive's once it is complete."""
    store, path = fs.FileSystem.from_uri(folder)
    rows: list[tuple] = []
    out, name, offset = None, "", 0

    def finished() -> pd.DataFrame:
        out.close()
        return pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])

    for batch in batches:
        for page, url, html, refers_to in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
            if out is None:
                name, offset, rows = f"{uuid.uuid4().hex}.warc.gz", 0, []
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            payload = html.encode("utf-8")
            digest, target = payload_digest(payload), None if pd.isna(refers_to) else int(refers_to)
            packer = zlib.compressobj(3, zlib.DEFLATED, 31)
            data = packer.compress(warc_record(page, url, payload, digest, target)) + packer.flush()
            out.write(data)
            rows.append((page, url, "response" if target is None else "revisit", digest, name, offset, len(data)))
            offset += len(data)
            if offset >= ARCHIVE:
                yield finished()
                out = None
    if out is not None:
        yield finished()


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0) -> DataFrame:
    """Write a record for each of ``pages`` (page_id, url, html) into new
    archives in ``folder`` and return the index.

    The payload is the html in UTF-8, a null one is empty. Of pages with equal
    payloads of ``least_revisit`` bytes or more, the one with the smallest
    page_id is stored and the others become revisits of it.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    payloads = pages.where(F.octet_length("html") >= least_revisit).select("page_id", F.sha2("html", 256).alias("_same"))
    stored = payloads.groupBy("_same").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n"))
    revisits = (
        payloads.join(stored.where("_n > 1"), "_same").where("page_id != refers_to").select("page_id", "refers_to")
    )
    return stable(pages.join(revisits, "page_id", "left").mapInPandas(lambda b: _write(b, folder), INDEX))


def _ranges(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Runs of index rows, sorted by archive and offset, to fetch in one read."""
    start = 0
    archive, offset, length = (rows[c].tolist() for c in ("archive", "offset", "length"))
    for i in range(1, len(rows) + 1):
        if (
            i == len(rows)
            or archive[i] != archive[start]
            or offset[i] > offset[i - 1] + length[i - 1] + GAP
            or offset[i] + length[i] > offset[start] + READ
        ):
            yield rows.iloc[start:i]
            start = i


def _read(batches: Iterable[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    store, path = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for run in _ranges(batch):
            first, last = run.iloc[0], run.iloc[-1]
            with store.open_input_file(f"{path}/{first['archive']}") as file:
                data = file.read_at(int(last["offset"] + last["length"] - first["offset"]), int(first["offset"]))
            at = run["offset"] - first["offset"]
            records = [parse_record(zlib.decompress(data[a : a + n], 31)) for a, n in zip(at, run["length"])]
            out = pd.DataFrame(records)
            out["refers_to"] = out["refers_to"].astype("Int64")
            yield out


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name, from the archives in
    ``folder``: page_id, url, record_type, refers_to, digest, payload_bytes
    and payload (empty for revisits)."""
    ordered = index.select("archive", "offset", "length", F.expr(f"offset div {SPAN}").alias("_span"))
    ordered = ordered.repartition("archive", "_span").sortWithinPartitions("archive", "offset").drop("_span")
    return ordered.mapInPandas(
        lambda batches: _read(batches, folder),
        "page_id long, url string, record_type string, refers_to long, digest string, payload_bytes long, payload binary",
    )


def archive_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages under the checkpoint folder and read every record
    back: size and digest of its payload, and what it refers to."""
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    index = write_archives(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), folder)
    return read_records(index, folder).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )
