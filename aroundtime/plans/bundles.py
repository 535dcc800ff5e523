"""From tar.gz landing bundles to typed tables, a quarantine and a manifest,
and the order context report over all bundles as one data set.

Every data line of a wanted member ends up in exactly one place: the typed
table of its member, or the quarantine with the first reason that applies:

* ``field_count``   the line has another number of fields than the header;
* ``null_order_id`` an orders line without an order id;
* ``bad_number``    an order id, index or status code that is not an integer
                    (a ``.0`` fraction is allowed);
* ``bad_time``      a non-NULL time that does not parse.

Columns bind by header name in any order; a blank first header is the index
column (``seq``). Values otherwise stay as written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.plans.report import order_context_report
from aroundtime.sources.archive import (
    CONNECTIVITY_MEMBER,
    ORDERS_MEMBER,
    POLLING_MEMBER,
    WANTED_MEMBERS,
    member_lines,
    scan_bundles,
)
from aroundtime.sources.csvio import (
    NULL_TOKENS,
    null_if_token,
    parse_integer,
    parse_time,
    write_mode,
    write_report_csv,
)
from aroundtime.sources.tables import MissingInputError, read_table


@dataclass(frozen=True)
class MemberSpec:
    """How to type one member: columns by kind, and which are required."""

    member: str
    integers: dict[str, str] = field(default_factory=dict)  # name -> Spark type
    times: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        names = [*self.integers, *self.times, *self.texts]
        return [n for n in names if n not in self.optional]

    @property
    def output(self) -> list[str]:
        return [*self.integers, *self.times, *self.texts]


ORDERS = MemberSpec(
    ORDERS_MEMBER,
    integers={"order_id": "long"},
    times=("order_creation_time",),
    texts=("device_id", "channel"),
    optional=("channel",),
    not_null=("order_id",),
)
POLLING = MemberSpec(
    POLLING_MEMBER,
    integers={"status_code": "int"},
    times=("creation_time",),
    texts=("device_id", "error_code"),
)
CONNECTIVITY = MemberSpec(
    CONNECTIVITY_MEMBER,
    times=("creation_time",),
    texts=("device_id", "status"),
)
SPECS = {s.member: s for s in (ORDERS, POLLING, CONNECTIVITY)}

# Output column order of the three typed tables.
ORDERS_COLUMNS = ["path", "line_no", "seq", "order_id", "device_id", "order_creation_time", "channel"]
POLLING_COLUMNS = ["path", "line_no", "seq", "device_id", "creation_time", "status_code", "error_code"]
CONNECTIVITY_COLUMNS = ["path", "line_no", "seq", "device_id", "creation_time", "status"]
TABLE_COLUMNS = {ORDERS_MEMBER: ORDERS_COLUMNS, POLLING_MEMBER: POLLING_COLUMNS, CONNECTIVITY_MEMBER: CONNECTIVITY_COLUMNS}


def scan(bundles: DataFrame) -> DataFrame:
    """Scan every bundle once; the result is reused by all the loads."""
    return scan_bundles(bundles).persist(StorageLevel.MEMORY_AND_DISK)


def check_members(scanned: DataFrame, *specs: MemberSpec) -> None:
    """Fail naming the member when no bundle holds it, or naming a required
    column that no header of it provides (one job for all ``specs``)."""
    members = [s.member for s in specs]
    needed = sorted({name for s in specs for name in s.required})
    rows = (
        scanned.where(F.col("member").isin(*members) & (F.col("line_no") == 1))
        .select("member", F.explode("header").alias("column"))
        .where(F.col("column").isin(*needed))
        .distinct()
        .collect()
    )
    seen: dict[str, set[str]] = {}
    for r in rows:
        seen.setdefault(r["member"], set()).add(r["column"])
    for spec in specs:
        if spec.member not in seen:
            raise MissingInputError(f"no bundle holds {spec.member}")
        for name in spec.required:
            if name not in seen[spec.member]:
                raise MissingInputError(f"{spec.member}: no header provides column {name!r}")


def field_text(name: str) -> Column:
    """The text of column ``name`` of a data line, bound by header name;
    NULL for a null token or when the header lacks the column."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return null_if_token(F.try_element_at(F.col("fields"), F.when(pos > 0, pos.cast("int"))), NULL_TOKENS)


def _index_field() -> Column:
    has_index = F.try_element_at(F.col("header"), F.lit(1)) == F.lit("")
    return F.when(has_index, null_if_token(F.try_element_at(F.col("fields"), F.lit(1)), NULL_TOKENS))


def _typed(spec: MemberSpec) -> tuple[dict[str, Column], Column]:
    """Typed value columns and the rejection reason (NULL when accepted)."""
    raw = {"seq": _index_field(), **{n: field_text(n) for n in spec.output}}
    values: dict[str, Column] = {"seq": parse_integer(raw["seq"])}
    bad_number = raw["seq"].isNotNull() & values["seq"].isNull()
    for n, typ in spec.integers.items():
        values[n] = parse_integer(raw[n]).try_cast(typ)
        bad_number = bad_number | (raw[n].isNotNull() & values[n].isNull())
    bad_time = F.lit(False)
    for n in spec.times:
        values[n] = parse_time(raw[n])
        bad_time = bad_time | (raw[n].isNotNull() & values[n].isNull())
    for n in spec.texts:
        values[n] = raw[n]
    null_key = F.lit(False)
    for n in spec.not_null:
        null_key = null_key | raw[n].isNull()
    reason = (
        F.when(F.size("fields") != F.size("header"), "field_count")
        .when(null_key, "null_order_id")
        .when(bad_number.cast("boolean"), "bad_number")
        .when(bad_time, "bad_time")
    )
    return values, reason


def data_lines(scanned: DataFrame, member: str) -> DataFrame:
    """Data lines (after the header) of one wanted member of all bundles."""
    return scanned.where((F.col("member") == member) & (F.col("line_no") > 1))


def load_member(scanned: DataFrame, spec: MemberSpec, check: bool = True) -> DataFrame:
    """Accepted, typed rows of one member across all bundles."""
    if check:
        check_members(scanned, spec)
    values, reason = _typed(spec)
    rows = data_lines(scanned, spec.member).withColumn("_reason", reason).where(F.col("_reason").isNull())
    return rows.select(*[values[c].alias(c) if c in values else F.col(c) for c in TABLE_COLUMNS[spec.member]])


def rejected_rows(scanned: DataFrame) -> DataFrame:
    """Data lines of wanted members that no load accepts, with the reason."""
    parts = []
    for spec in SPECS.values():
        _, reason = _typed(spec)
        parts.append(
            data_lines(scanned, spec.member)
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("path", "member", "line_no", "line", "reason")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def member_counts(scanned: DataFrame) -> DataFrame:
    """Accepted and rejected data lines (path, member, accepted, rejected) of
    every wanted member that a bundle holds as a regular file."""
    held = scanned.where((F.col("line_no") == 0) & (F.col("entry_type") == "file") & F.col("member").isin(*WANTED_MEMBERS))
    counts = held.select("path", "member", F.lit(0).alias("accepted"), F.lit(0).alias("rejected"))
    for spec in SPECS.values():
        bad = _typed(spec)[1].isNotNull().cast("int")
        counts = counts.unionByName(
            data_lines(scanned, spec.member).select("path", "member", (1 - bad).alias("accepted"), bad.alias("rejected"))
        )
    return counts.groupBy("path", "member").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))


def manifest(bundles: DataFrame, scanned: DataFrame, check: bool = True) -> DataFrame:
    """One row per bundle: wanted members present and missing, ignored
    entries, data lines and rejected lines."""
    entries = scanned.where(F.col("line_no") == 0)
    wanted = F.array(*[F.lit(m) for m in WANTED_MEMBERS])
    is_wanted_file = (F.col("entry_type") == "file") & F.col("member").isin(*WANTED_MEMBERS)
    per_entry = entries.groupBy("path").agg(
        F.array_sort(F.collect_set(F.when(is_wanted_file, F.col("member")))).alias("present"),
        F.array_sort(
            F.collect_set(
                F.when(~is_wanted_file & F.col("entry_type").isin("file", "other"), F.col("member"))
            )
        ).alias("ignored"),
    )
    lines = (
        scanned.where((F.col("line_no") > 1) & F.col("member").isin(*WANTED_MEMBERS))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("data_lines"))
    )
    rejected = rejected_rows(scanned).groupBy("path").agg(F.count(F.lit(1)).alias("rejected"))
    out = (
        bundles.select("path", "length")
        .join(per_entry, "path", "left")
        .join(lines, "path", "left")
        .join(rejected, "path", "left")
    )
    present = F.coalesce(F.col("present"), F.array().cast("array<string>"))
    out = out.select(
        "path",
        "length",
        present.alias("present"),
        F.array_sort(F.array_except(wanted, present)).alias("missing"),
        F.coalesce(F.col("ignored"), F.array().cast("array<string>")).alias("ignored"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
    )
    if check:
        held = {r["member"] for r in entries.where(is_wanted_file).select("member").distinct().collect()}
        for m in WANTED_MEMBERS:
            if m not in held:
                raise MissingInputError(f"no bundle holds {m}")
    return out


def bundle_report(scanned: DataFrame) -> DataFrame:
    """The order context report over the accepted rows of all bundles.

    An order id on several rows takes its row with the smallest (path,
    line_no); status rows tied on time go to the smallest (path, line_no).
    """
    check_members(scanned, ORDERS, POLLING, CONNECTIVITY)
    orders_rows = load_member(scanned, ORDERS, check=False)
    polls = load_member(scanned, POLLING, check=False)
    connectivity = load_member(scanned, CONNECTIVITY, check=False)
    first = F.min_by(
        F.struct("device_id", "order_creation_time", "channel"), F.struct("path", "line_no")
    )
    orders = orders_rows.groupBy("order_id").agg(first.alias("_o")).select(
        "order_id", "_o.device_id", "_o.order_creation_time", "_o.channel"
    )
    return order_context_report(
        orders, polls, connectivity, status_tiebreak=F.struct("path", "line_no")
    )


# ---------------------------------------------------------------- jobs


def _scanned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    bundles = read_table(spark, data_dir, "bundles")
    return bundles, scan(bundles)


def bundle_member_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_lines(scan_bundles(read_table(spark, data_dir, "bundles")))


def bundle_orders_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_member(_scanned(spark, data_dir)[1], ORDERS)


def bundle_polling_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_member(_scanned(spark, data_dir)[1], POLLING)


def bundle_connectivity_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_member(_scanned(spark, data_dir)[1], CONNECTIVITY)


def bundle_rejected_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_rows(_scanned(spark, data_dir)[1])


def bundle_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bundles, scanned = _scanned(spark, data_dir)
    return manifest(bundles, scanned)


def bundle_order_context_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundle_report(_scanned(spark, data_dir)[1])


def load_bundles_to_tables(spark: SparkSession, data_dir: str, out_dir: str, replace: bool = False) -> None:
    """Write the three typed tables, the quarantine and the manifest as
    Parquet folders under ``out_dir``, scanning the bundles once (earlier
    output is replaced only with ``replace``)."""
    bundles, scanned = _scanned(spark, data_dir)
    mode = write_mode(replace)
    check_members(scanned, ORDERS, POLLING, CONNECTIVITY)
    for name, spec in (("orders", ORDERS), ("polling", POLLING), ("connectivity_status", CONNECTIVITY)):
        load_member(scanned, spec, check=False).write.mode(mode).parquet(f"{out_dir}/{name}")
    rejected_rows(scanned).write.mode(mode).parquet(f"{out_dir}/rejected")
    manifest(bundles, scanned).write.mode(mode).parquet(f"{out_dir}/manifest")


def write_bundle_report(spark: SparkSession, data_dir: str, out_path: str, replace: bool = False) -> None:
    """Run the bundle report and write it as a CSV folder with a header (an
    earlier report there is replaced only with ``replace``)."""
    write_report_csv(bundle_order_context_report_job(spark, data_dir), out_path, replace=replace)
