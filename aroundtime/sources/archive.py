"""Distributed scan of tar.gz landing bundles.

A bundle is one row of a binary-file listing (path, modified_at, length,
content). Each Spark task streams the archives of its rows through
``tarfile`` in memory, inside a Pandas map over Arrow batches: nothing is
written to local disk and member paths are never used as file names, so
``../`` or absolute names are harmless and simply ignored. A bundle cannot be
split, so parallelism comes from the number of bundles.

The scan emits one row per archive entry (``line_no`` 0) and one per physical
line of each wanted member (``line_no`` from 1, the header being line 1), with
the member's header and the line split into CSV fields, so that the loading
jobs bind columns by name without joining lines to headers.
"""

from __future__ import annotations

import io
import re
import tarfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aroundtime.config import ship_by_value

ORDERS_MEMBER = "dataset/orders.csv"
POLLING_MEMBER = "dataset/polling.csv"
CONNECTIVITY_MEMBER = "dataset/connectivity_status.csv"
WANTED_MEMBERS = (ORDERS_MEMBER, POLLING_MEMBER, CONNECTIVITY_MEMBER)

ship_by_value(__name__)

SCAN_SCHEMA = (
    "path string, member string, entry_type string, line_no long, line string, "
    "header array<string>, fields array<string>"
)



class DamagedBundleError(ValueError):
    """A bundle can't be read to its end."""


_BOM = "\ufeff"
_FLUSH_ROWS = 20_000


def split_lines(data: bytes) -> list[str]:
    """Physical lines of a member held in memory (see ``iter_lines``)."""
    return list(iter_lines(io.BytesIO(data)))


def iter_lines(stream) -> Iterator[str]:
    """Physical lines of a member, read incrementally: UTF-8, split on LF
    only, a CR before the LF removed, a BOM dropped from the first line, and
    no line for an empty remainder after the final line end. Memory use is
    one line, not one member."""
    first = True
    while True:
        raw = stream.readline()
        if not raw:
            return
        if raw.endswith(b"\n"):
            raw = raw[:-1]
            if raw.endswith(b"\r"):
                raw = raw[:-1]
        line = raw.decode("utf-8", errors="replace")
        if first:
            if line.startswith(_BOM):
                line = line[len(_BOM):]
            first = False
        yield line


# A field: quoted text (and what follows its end quote), or text up to a comma.
_FIELD = re.compile(r'(?:"((?:[^"]|"")*)"([^,]*)|([^,]*))(?:,|$)', re.DOTALL)


def csv_fields(line: str) -> list[str]:
    """Fields of one CSV line: commas split, double quotes quote. Any text is
    accepted, of any length and with any control character."""
    if '"' not in line:
        return line.split(",") if line else []
    fields, at = [], 0
    while True:
        field = _FIELD.match(line, at)
        quoted, rest, plain = field.groups()
        fields.append(plain if quoted is None else quoted.replace('""', '"') + rest)
        at = field.end()
        if at == len(line):
            return [*fields, ""] if field.group().endswith(",") else fields


def _entry_type(info: tarfile.TarInfo) -> str:
    if info.isdir():
        return "dir"
    if info.isfile():
        return "file"
    return "other"


def _scan_one(path: str, content: bytes, wanted: tuple[str, ...], skip_damaged: bool) -> Iterator[tuple]:
    try:
        with tarfile.open(fileobj=io.BytesIO(content), mode="r|gz") as tar:
            for info in tar:
                kind = _entry_type(info)
                yield (path, info.name, kind, 0, None, None, None)
                if kind != "file" or info.name not in wanted:
                    continue
                member = tar.extractfile(info)
                if member is None:
                    continue
                header: list[str] = []
                for i, line in enumerate(iter_lines(member), start=1):
                    fields = csv_fields(line)
                    if i == 1:
                        header = fields
                    yield (path, info.name, kind, i, line, header, fields)
    except (tarfile.TarError, OSError, EOFError, zlib.error) as exc:
        if not skip_damaged:
            raise DamagedBundleError(f"bundle {path} is damaged: {exc}") from exc
        yield (path, f"<unreadable: {type(exc).__name__}>", "unreadable", 0, None, None, None)


_COLUMNS = ["path", "member", "entry_type", "line_no", "line", "header", "fields"]


def _scanner(wanted: tuple[str, ...], skip_damaged: bool):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buf: list[tuple] = []
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for row in _scan_one(path, bytes(content), wanted, skip_damaged):
                    buf.append(row)
                    if len(buf) >= _FLUSH_ROWS:
                        yield pd.DataFrame(buf, columns=_COLUMNS)
                        buf = []
        if buf:
            yield pd.DataFrame(buf, columns=_COLUMNS)

    return scan


def scan_bundles(
    bundles: DataFrame, wanted: tuple[str, ...] = WANTED_MEMBERS, skip_damaged: bool = False
) -> DataFrame:
    """Entries and wanted-member lines of every bundle (see module doc).

    The bundles are dealt out over all tasks: a Parquet file of many archives
    would else be read by one. A damaged bundle fails the scan by name; with
    ``skip_damaged`` what could be read of it is kept and an entry of type
    ``unreadable`` marks it.
    """
    tasks = int(bundles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = bundles.select("path", "content").repartition(tasks, "path")
    return dealt.mapInPandas(_scanner(tuple(wanted), skip_damaged), SCAN_SCHEMA)


def member_lines(scanned: DataFrame) -> DataFrame:
    """One row per physical line of a wanted member: path, member, line_no, line."""
    return scanned.where(F.col("line_no") >= 1).select("path", "member", "line_no", "line")
