"""Streaming jobs over the poll and connectivity landing folders.

Each ``start_*`` function starts one streaming query and returns it; with
``available_now`` it processes everything that has landed and stops, which
is how a scheduled job runs, and a later start resumes from the checkpoint.
Each ``read_*`` function returns the job's current result table.

Event-time watermarks are not used for the counts: polls may arrive days
late and broken clocks put some times decades away, so any watermark on
event time would either drop late rows or be pushed forward by a single
future time. State therefore grows with the number of (key, minute/hour)
groups, which is bounded by the key space; clusters should use the RocksDB
state store provider for it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aroundtime.functions.timecols import floor_time, micros_between
from aroundtime.plans.devices import SESSION_GAP_US
from aroundtime.streaming import changelog
from aroundtime.streaming.streams import POLL_SCHEMA

POLL_COLUMNS = [f.name for f in POLL_SCHEMA.fields]
LATE_LIMIT_US = 6 * 3_600_000_000
ALERT_MIN_POLLS = 10


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _located(df: DataFrame) -> DataFrame:
    return df.where(F.col("device_id").isNotNull() & F.col("creation_time").isNotNull())


# ---------------------------------------------------------------- dedup


_DAY = "received_day"
_STORED_POLLS = (
    "seq bigint, device_id string, creation_time timestamp_ntz, status_code int, error_code string, "
    f"received_at timestamp_ntz, {_DAY} date, batch_id bigint, attempt bigint"
)


def _write_new_polls(out: str):
    """Appends the polls of a batch that no earlier batch has written."""
    day = F.col("received_at").cast("date")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = batch.groupBy(day.alias(_DAY)).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).collect()
        if not days:
            return
        # Copies agree in received_at, too, so they can only lie in the same days.
        timed = [r for r in days if r[_DAY] is not None]
        same = F.col(_DAY).isNull() if len(timed) < len(days) else F.lit(False)
        if timed:
            first, last = min(r["first"] for r in timed), max(r["last"] for r in timed)
            span = F.col("received_at").between(*(F.lit(str(t)).cast("timestamp_ntz") for t in (first, last)))
            same = same | (F.col(_DAY).isin([r[_DAY] for r in timed]) & span)
        written = spark.read.schema(_STORED_POLLS).parquet(out).where(same & (F.col("batch_id") < batch_id))
        both = batch.select(*POLL_COLUMNS, F.lit(False).alias("_old")).unionByName(
            written.select(*POLL_COLUMNS, F.lit(True).alias("_old"))
        )
        new = both.groupBy(*POLL_COLUMNS).agg(F.max("_old").alias("_old")).where(~F.col("_old")).drop("_old")
        new = new.withColumn(_DAY, day).withColumn("attempt", F.lit(time.time_ns()).cast("long"))
        changelog.writer(out, [_DAY, "attempt"])(new, batch_id)

    return write


def start_poll_dedup(polls: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct poll row once to the Parquet table ``out``.

    Copies are exact, ``received_at`` included. There is no horizon: files may
    land in any order, days late or as a backfill, and a poll that was never
    seen before must not be lost. The table itself is the memory of what was
    written: it is partitioned by the day of ``received_at``, and a batch is
    compared with the days that it holds, so neither the state in memory nor
    the work for a batch grows with the history. When a batch is run again
    after a failure, readers use its latest attempt only.
    """
    empty = polls.sparkSession.createDataFrame([], _STORED_POLLS)  # makes the folder, without a file
    empty.write.mode("ignore").partitionBy(_DAY, "attempt", changelog.BATCH_COLUMN).parquet(out)
    return _start(polls.writeStream.foreachBatch(_write_new_polls(out)), checkpoint, available_now)


def read_poll_dedup(spark: SparkSession, out: str) -> DataFrame:
    log = spark.read.schema(_STORED_POLLS).parquet(out)
    latest = log.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return log.join(F.broadcast(latest), ["batch_id", "attempt"], "left_semi").select(*POLL_COLUMNS)


# ---------------------------------------------------------------- counts


def start_status_per_minute(polls: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Polls per minute of event time and status code, updated as rows
    arrive, late rows included; written as a changelog."""
    counts = (
        polls.where(F.col("creation_time").isNotNull())
        .groupBy(floor_time("creation_time", 60).alias("minute"), "status_code")
        .agg(F.count(F.lit(1)).alias("polls"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(changelog.writer(out))
    return _start(writer, checkpoint, available_now)


def read_status_per_minute(spark: SparkSession, out: str) -> DataFrame:
    return changelog.read_current(spark, out, ["minute", "status_code"])


def start_device_latest_status(
    status: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Each device's current status: its row with the greatest time, ties to
    the lowest seq, whatever the arrival order."""
    best = F.max(F.struct(F.col("creation_time"), (-F.col("seq")).alias("neg_seq"), F.col("status")))
    latest = (
        _located(status)
        .groupBy("device_id")
        .agg(best.alias("_m"))
        .select(
            "device_id",
            F.col("_m.status").alias("status"),
            F.col("_m.creation_time").alias("status_time"),
            (-F.col("_m.neg_seq")).alias("seq"),
        )
    )
    writer = latest.writeStream.outputMode("update").foreachBatch(changelog.writer(out))
    return _start(writer, checkpoint, available_now)


def read_device_latest_status(spark: SparkSession, out: str) -> DataFrame:
    return changelog.read_current(spark, out, ["device_id"])


def _write_alerts(out: str, min_polls: int):
    """Writes the batch's windows that are alerts, and withdraws earlier alerts
    of its windows that no longer are."""
    keys = ["device_id", "window_start"]

    def write(batch: DataFrame, batch_id: int) -> None:
        holds = (F.col("polls") >= min_polls) & (F.col("errors") * 2 >= F.col("polls"))
        raised = batch.sparkSession.read.schema(_ALERTS).parquet(out).select(*keys).distinct()
        alerts = batch.where(holds).withColumn("raised", F.lit(True))
        withdrawn = batch.where(~holds).join(raised, keys, "left_semi").withColumn("raised", F.lit(False))
        changelog.writer(out)(alerts.unionByName(withdrawn), batch_id)

    return write


_ALERTS = "device_id string, window_start timestamp_ntz, polls bigint, errors bigint, raised boolean, batch_id bigint"


def start_error_alerts(
    polls: DataFrame, out: str, checkpoint: str, available_now: bool = True, min_polls: int = ALERT_MIN_POLLS
) -> StreamingQuery:
    """Alerts, as polls arrive, for devices and 5-minute windows of event time
    in which at least half of ``min_polls`` or more polls failed. An alert is
    written again when its counts change, and withdrawn (``raised`` false) when
    later polls succeed."""
    windows = (
        _located(polls)
        .groupBy("device_id", floor_time("creation_time", 300).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("polls"), F.count("error_code").alias("errors"))
    )
    empty = polls.sparkSession.createDataFrame([], _ALERTS)  # makes the folder, without a file
    empty.write.mode("ignore").partitionBy(changelog.BATCH_COLUMN).parquet(out)
    return _start(windows.writeStream.outputMode("update").foreachBatch(_write_alerts(out, min_polls)), checkpoint, available_now)


def read_error_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that hold."""
    log = spark.read.schema(_ALERTS).parquet(out)
    return changelog.latest_rows(log, ["device_id", "window_start"]).where("raised").select(
        "device_id",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"),
        "polls",
        "errors",
    )


def _too_late(limit_us: int = LATE_LIMIT_US):
    return F.col("creation_time").isNull() | (
        micros_between("creation_time", "received_at") > F.lit(limit_us)
    )


def start_late_poll_drop(
    polls: DataFrame, out: str, dropped_out: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Hourly accepted/dropped counts, dropping rows that arrive more than
    six hours after their event time (or have none); dropped rows are
    appended unchanged to ``dropped_out``. Returns both queries."""
    late = _too_late()
    counts = (
        polls.where(F.col("creation_time").isNotNull())
        .groupBy(floor_time("creation_time", 3600).alias("hour"))
        .agg(F.count_if(~late).alias("accepted"), F.count_if(late).alias("dropped"))
    )
    q1 = _start(
        counts.writeStream.outputMode("update").foreachBatch(changelog.writer(out)),
        f"{checkpoint}/counts",
        available_now,
    )
    side = polls.where(late).writeStream.format("parquet").option("path", dropped_out).outputMode("append")
    q2 = _start(side, f"{checkpoint}/dropped", available_now)
    return q1, q2


def read_late_poll_drop(spark: SparkSession, out: str) -> DataFrame:
    return changelog.read_current(spark, out, ["hour"])


# ---------------------------------------------------------------- sessions

_SESSIONS = (
    "device_id string, session_start timestamp_ntz, session_end timestamp_ntz, polls bigint, error_polls bigint, batch_id bigint"
)


def merge_sessions(sessions: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Sessions (device_id, session_start, session_end, polls, error_polls,
    ``new``) joined where at most ``gap_us`` lies between them.

    Only sessions with a part that is ``new`` are returned, and for each older
    one that went into a session with an earlier start a row without polls.
    """
    starts = sessions.groupBy("device_id", "session_start").agg(
        F.max("session_end").alias("session_end"),
        F.sum("polls").alias("polls"),
        F.sum("error_polls").alias("error_polls"),
        F.max("new").alias("new"),
        (~F.min("new")).alias("old"),
    )
    # A device has few sessions and stretches, however many its polls.
    order = Window.partitionBy("device_id").orderBy("session_start")
    reach = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = reach.isNull() | (micros_between(reach, "session_start") > F.lit(gap_us))
    begun = starts.withColumn("_begun", F.when(apart, F.col("session_start")))
    parts = begun.withColumn("_start", F.max("_begun").over(order))
    row = ["session_start", "session_end", "polls", "error_polls"]
    gone = F.struct("session_start", "session_end", F.lit(0).cast("long").alias("polls"), F.lit(0).cast("long").alias("error_polls"))
    merged = parts.groupBy("device_id", "_start").agg(
        F.max("session_end").alias("session_end"),
        F.sum("polls").alias("polls"),
        F.sum("error_polls").alias("error_polls"),
        F.max("new").alias("new"),
        F.collect_list(F.when(F.col("old") & (F.col("session_start") > F.col("_start")), gone)).alias("gone"),
    )
    now = F.array(F.struct(*[c.alias(n) for c, n in zip(map(F.col, ["_start", *row[1:]]), row)]))
    return merged.where("new").select("device_id", F.inline(F.concat(now, "gone")))


def _write_sessions(out: str, gap_us: int):
    """Writes the sessions that a batch begins, lengthens or merges."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Polls of a device in the same stretch of time as long as the gap are never apart.
        stretch = F.window("creation_time", f"{gap_us} microseconds")
        new = (
            _located(batch)
            .groupBy("device_id", stretch)
            .agg(
                F.min("creation_time").alias("session_start"),
                F.max("creation_time").alias("session_end"),
                F.count(F.lit(1)).alias("polls"),
                F.count("error_code").alias("error_polls"),
            )
            .drop("window")
            .withColumn("new", F.lit(True))
        )
        log = batch.sparkSession.read.schema(_SESSIONS).parquet(out).where(F.col("batch_id") < batch_id)
        current = changelog.latest_rows(log, ["device_id", "session_start"]).where("polls > 0")
        changelog.writer(out)(merge_sessions(new.unionByName(current.withColumn("new", F.lit(False))), gap_us), batch_id)

    return write


def start_device_sessions(
    polls: DataFrame, out: str, checkpoint: str, gap_us: int = SESSION_GAP_US, available_now: bool = True
) -> StreamingQuery:
    """Sessions per device (a gap above ``gap_us`` cuts), merged when late polls
    bridge them. The table of sessions is the job's state: the polls
    of a batch are merged with the sessions written before, and only sessions
    that change are written again. One that a late poll merges into an
    earlier session is withdrawn by a row without polls."""
    empty = polls.sparkSession.createDataFrame([], _SESSIONS)  # makes the folder, without a file
    empty.write.mode("ignore").partitionBy(changelog.BATCH_COLUMN).parquet(out)
    return _start(polls.writeStream.foreachBatch(_write_sessions(out, gap_us)), checkpoint, available_now)


def read_device_sessions(spark: SparkSession, out: str) -> DataFrame:
    log = spark.read.schema(_SESSIONS).parquet(out)
    return changelog.latest_rows(log, ["device_id", "session_start"]).where("polls > 0")
