"""Data-quality checks on the input tables: keys, copies, spellings, arrival.

The report assumes a unique order key, exact device ids and the two status
spellings; these jobs measure how far the data departs from that, and the
strict variants stop a run before it reports on bad keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.functions.labels import OFFLINE, ONLINE
from aroundtime.functions.timecols import micros_between
from aroundtime.sources.csvio import write_mode
from aroundtime.sources.tables import POLL_COLUMNS, read_table

# A well-formed device id: "dv-" and twelve lowercase hexadecimal digits.
DEVICE_ID_PATTERN = r"\Adv-[0-9a-f]{12}\z"
DEVICE_ID_LENGTH = 15

# Leading/trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# White space, format characters (such as zero-width space) and dashes.
_STATUS_NOISE = r"(?U)[\s\p{Cf}\p{Pd}]"


class KeyCheckError(ValueError):
    """An input key fails a strict check."""


def order_key_duplicates(dispatches: DataFrame) -> DataFrame:
    """order_id values on more than one row, with how many distinct rows."""
    whole = dispatches.groupBy(*dispatches.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        whole.groupBy("order_id")
        .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("rows") > 1)
    )


def dispatch_key_check(dispatches: DataFrame, strict: bool = False) -> DataFrame:
    """Repeated order ids; with ``strict`` fail when copies differ."""
    dups = order_key_duplicates(dispatches)
    if strict:
        bad = dups.where(F.col("variants") > 1).limit(10).collect()
        if bad:
            raise KeyCheckError(
                "order_id with differing rows: " + ", ".join(str(r["order_id"]) for r in bad)
            )
    return dups


def dispatch_key_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dispatch_key_check(read_table(spark, data_dir, "dispatches"))


def duplicate_poll_rows(polls: DataFrame) -> DataFrame:
    """Per device, poll rows that are exact copies of another row."""
    whole = polls.groupBy(*POLL_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        whole.groupBy("device_id")
        .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))
        .where(F.col("extra_copies") > 0)
    )


def duplicate_poll_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_poll_rows(read_table(spark, data_dir, "polls"))


def poll_dedup(polls: DataFrame) -> DataFrame:
    """Distinct poll rows, all six columns compared, values unchanged."""
    return polls.select(*POLL_COLUMNS).distinct()


def poll_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_dedup(read_table(spark, data_dir, "polls"))


def write_poll_dedup(spark: SparkSession, data_dir: str, out_path: str, replace: bool = False) -> None:
    """Write the deduplicated poll table as Parquet at ``out_path`` (an
    existing folder there is replaced only with ``replace``)."""
    poll_dedup_job(spark, data_dir).write.mode(write_mode(replace)).parquet(out_path)


def lateness_band(created, received):
    late = micros_between(created, received)
    minute, hour, day = 60_000_000, 3_600_000_000, 86_400_000_000
    return (
        F.when(created.isNull(), "no_time")
        .when(late < 0, "negative")
        .when(late <= minute, "on_time")
        .when(late <= hour, "1m_1h")
        .when(late <= day, "1h_1d")
        .otherwise("over_1d")
    )


def late_poll_arrivals(polls: DataFrame) -> DataFrame:
    """Rows and devices per arrival day and lateness band."""
    return polls.groupBy(
        F.to_date("received_at").alias("arrival_day"),
        lateness_band(F.col("creation_time"), F.col("received_at")).alias("band"),
    ).agg(F.count(F.lit(1)).alias("polls"), F.count_distinct("device_id").alias("devices"))


def late_poll_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_poll_arrivals(read_table(spark, data_dir, "polls"))


def _well_formed(c):
    return c.rlike(DEVICE_ID_PATTERN)


def device_id_reason(d):
    """The first reason that applies: null, whitespace, case, too_long, other."""
    well = _well_formed
    return (
        F.when(d.isNull(), "null")
        .when(well(F.regexp_replace(d, _EDGE_SPACE, "")), "whitespace")
        .when(well(F.lower(d)), "case")
        .when(F.length(d) > DEVICE_ID_LENGTH, "too_long")
        .otherwise("other")
    )


def device_id_anomalies(tables: dict[str, DataFrame]) -> DataFrame:
    """Malformed or NULL device ids per table, with row counts and a reason."""
    parts = []
    for name, df in tables.items():
        counted = (
            df.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("device_id").isNull() | ~F.col("device_id").rlike(DEVICE_ID_PATTERN))
        )
        parts.append(
            counted.select(
                F.lit(name).alias("source_table"),
                "device_id",
                "rows",
                device_id_reason(F.col("device_id")).alias("reason"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def device_id_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_id_anomalies(
        {
            name: read_table(spark, data_dir, name, ["device_id"])
            for name in ("dispatches", "polls", "connectivity_log")
        }
    )


def canonical_status(status):
    """ONLINE or OFFLINE after removing spaces, format characters and dashes
    and upper-casing; NULL when it is neither."""
    cleaned = F.upper(F.regexp_replace(status, _STATUS_NOISE, ""))
    return F.when(cleaned.isin(ONLINE, OFFLINE), cleaned)


def connectivity_status_anomalies(connectivity: DataFrame) -> DataFrame:
    """Status spellings other than exactly ONLINE or OFFLINE."""
    s = F.col("status")
    return (
        connectivity.where(s.isNull() | ~s.isin(ONLINE, OFFLINE))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("device_id").alias("devices"))
        .withColumn("mapped", canonical_status(F.col("status")))
    )


def connectivity_status_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return connectivity_status_anomalies(read_table(spark, data_dir, "connectivity_log"))


def error_code_clashes(polls: DataFrame) -> DataFrame:
    """Error codes whose spellings differ only in case or edge spaces."""
    per_code = (
        polls.where(F.col("error_code").isNotNull())
        .groupBy("error_code")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    normal = F.upper(F.regexp_replace("error_code", _EDGE_SPACE, ""))
    return (
        per_code.groupBy(normal.alias("normal_code"))
        .agg(
            F.array_sort(F.collect_set("error_code")).alias("spellings"),
            F.sum("_n").cast("long").alias("polls"),
        )
        .where(F.size("spellings") >= 2)
    )


def check_error_codes(polls: DataFrame) -> None:
    """Fail, naming them, when error codes would make clashing report columns."""
    rows = error_code_clashes(polls).collect()
    if rows:
        names = "; ".join(f"{r['normal_code']}: {', '.join(r['spellings'])}" for r in rows)
        raise KeyCheckError(f"error codes differ only in case or spaces: {names}")


def error_code_clash_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_code_clashes(read_table(spark, data_dir, "polls"))
