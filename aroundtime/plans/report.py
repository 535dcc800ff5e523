"""The order context report and the per-order features it is built from.

For each order dispatched to a device the report gives:

* the number of the device's polls in three closed windows around the order
  time (3 minutes before, 3 minutes after, 1 hour before), in total and per
  HTTP status code and per error code (``WITHOUT_ERR`` for none), the latter
  two as maps whose keys are the (window, code) pairs seen in the data;
* the time of the latest poll at or before the order and of the earliest at
  or after it, at any distance;
* the latest connectivity status logged at or before the order, and when.

A device id matches an equal id, compared exactly; by default a missing id
matches other missing ids (``match_null_keys=False`` gives SQL behaviour).

Plan: the counts come from one bucketed interval join over the envelope of
the windows, aggregated once per (order, status, error) and then once per
order; the nearest polls and latest status come from sort-based as-of joins
bucketed by (device, day). Every piece is keyed by ``order_id`` and left-joined
to the orders, which keeps orders with no device, no time or no polls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.functions.labels import NO_ERROR_LABEL, UNKNOWN_STATUS, code_text
from aroundtime.functions.timecols import epoch_micros
from aroundtime.operators.arrivals import latest_seen, next_seen, window_seen_sums
from aroundtime.operators.pivot import (
    MAX_PIVOT_KEYS,
    PivotKeyError,
    check_clashes,
    counts_map_sql,
    sql_string,
    zero_counts_map,
)
from aroundtime.operators.sequence import Running, running_window
from aroundtime.operators.temporal import MINUTE_US, asof_join, interval_join, window_edge_sums
from aroundtime.sources.tables import load_dataset, read_table

# Report windows: closed ranges of offsets (poll time minus order time), us.
DEFAULT_WINDOWS: dict[str, tuple[int, int]] = {
    "3m_before": (-3 * MINUTE_US, 0),
    "3m_after": (0, 3 * MINUTE_US),
    "1h_before": (-60 * MINUTE_US, 0),
}

ANCHOR_COLUMNS = ["order_id", "device_id", "order_creation_time"]

# Polls and status rows with this column (microseconds since 1970) count only
# for orders created at or after it.
SEEN_FROM = "seen_from"


class OrderKeyError(ValueError):
    """order_id is NULL, or one order_id has rows that differ."""


def distinct_orders(dispatches: DataFrame) -> DataFrame:
    """One row per order: exported copies of an order are identical, so the
    distinct rows are the orders (a hash aggregation with map-side partial
    aggregation). ``check_order_key`` verifies the assumption."""
    return dispatches.distinct()


def order_anchors(orders: DataFrame) -> DataFrame:
    """The narrow (order_id, device_id, order_creation_time) of each order.

    The heavy joins carry only these three columns; wide order columns such as
    free-text notes join back once, at the end.
    """
    return orders.select(*ANCHOR_COLUMNS).distinct()


def check_order_key(dispatches: DataFrame) -> None:
    """Fail on a NULL order_id or on an order_id whose rows differ."""
    from aroundtime.plans.quality import order_key_duplicates

    bad = order_key_duplicates(dispatches).where(
        F.col("order_id").isNull() | (F.col("variants") > 1)
    ).limit(5).collect()
    if bad:
        ids = ", ".join(str(r["order_id"]) for r in bad)
        raise OrderKeyError(f"order_id must be unique and non-null; offending ids: {ids}")


def _poll_events(polls: DataFrame) -> DataFrame:
    return polls.select(
        F.col("device_id").alias("_p_device"),
        "seq",
        "creation_time",
        "status_code",
        "error_code",
        *[c for c in polls.columns if c == SEEN_FROM],
    )


def order_poll_pairs(
    anchors: DataFrame,
    polls: DataFrame,
    lo_us: int,
    hi_us: int,
    match_null_keys: bool = True,
) -> DataFrame:
    """Every (order, poll) of the same device with offset in [lo, hi].

    Columns: the anchor columns, the poll's seq, creation_time, status_code,
    error_code and ``_offset_us``. Polls with a ``seen_from`` pair only with
    orders that see them.
    """
    pairs = interval_join(
        anchors.select(*ANCHOR_COLUMNS),
        _poll_events(polls),
        anchor_key="device_id",
        anchor_time="order_creation_time",
        event_key="_p_device",
        event_time="creation_time",
        lo_us=lo_us,
        hi_us=hi_us,
        match_null_keys=match_null_keys,
    )
    if SEEN_FROM in polls.columns:
        pairs = pairs.where(F.col(SEEN_FROM) <= epoch_micros("order_creation_time")).drop(SEEN_FROM)
    return pairs.drop("_p_device")


def _envelope(windows: Mapping[str, tuple[int, int]]) -> tuple[int, int]:
    return min(lo for lo, _ in windows.values()), max(hi for _, hi in windows.values())


FAMILIES = ("status", "error")


def _family_values(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {
            "_status": code_text("status_code"),
            "_error": F.coalesce(F.col("error_code"), F.lit(NO_ERROR_LABEL)),
        }
    )


def window_code_counts(
    anchors: DataFrame,
    polls: DataFrame,
    windows: Mapping[str, tuple[int, int]] = DEFAULT_WINDOWS,
    match_null_keys: bool = True,
    per: Column | str = "order_id",
) -> DataFrame:
    """Matching polls per (order, status text, error label) and window.

    One row per order and (status, error) combination met in the envelope of
    the windows, with ``_n_<window>`` counts. This is the shared, map-side
    aggregated intermediate of the window counts and their key discovery.
    ``per`` groups by something else of the order than its id, such as its day.
    """
    lo, hi = _envelope(windows)
    pairs = _family_values(order_poll_pairs(anchors, polls, lo, hi, match_null_keys))
    return pairs.groupBy(per, "_status", "_error").agg(
        *[
            F.count_if(F.col("_offset_us").between(wlo, whi)).alias(f"_n_{name}")
            for name, (wlo, whi) in windows.items()
        ]
    )


def pivot_entries(code_counts: DataFrame, windows: Sequence[str], per: str = "order_id") -> DataFrame:
    """Explode code counts into (order_id, window, family, value, n), n > 0."""
    structs = []
    for w in windows:
        for fam in FAMILIES:
            structs.append(
                F.struct(
                    F.lit(w).alias("window"),
                    F.lit(fam).alias("family"),
                    F.col(f"_{fam}").alias("value"),
                    F.col(f"_n_{w}").alias("n"),
                )
            )
    return (
        code_counts.select(per, F.explode(F.array(*structs)).alias("_e"))
        .select(per, "_e.*")
        .where(F.col("value").isNotNull() & (F.col("n") > 0))
    )


def pivot_columns(code_counts: DataFrame, windows: Sequence[str]) -> DataFrame:
    """(window, family, value, column_name, pairs) for every key in use."""
    return (
        pivot_entries(code_counts, windows)
        .groupBy("window", "family", "value")
        .agg(F.sum("n").cast("long").alias("pairs"))
        .select(
            "window",
            "family",
            "value",
            F.concat_ws("_", "family", "window", "value").alias("column_name"),
            "pairs",
        )
    )


def discover_keys(code_counts: DataFrame, windows: Sequence[str]) -> dict[str, list[tuple[str, str]]]:
    """Per family, the (window, value) pairs seen for some order, sorted by
    key name ``<window>_<value>``."""
    rows = (
        pivot_entries(code_counts, windows)
        .select("window", "family", "value")
        .distinct()
        .limit(MAX_PIVOT_KEYS + 1)
        .collect()
    )
    if len(rows) > MAX_PIVOT_KEYS:
        raise PivotKeyError(f"more than {MAX_PIVOT_KEYS} pivot keys; pass the codes explicitly")
    keys: dict[str, list[tuple[str, str]]] = {fam: [] for fam in FAMILIES}
    for r in sorted(rows, key=lambda r: _key_name(r["window"], r["value"])):
        keys[r["family"]].append((r["window"], r["value"]))
    return keys


def explicit_keys(
    windows: Sequence[str], status_codes: Sequence[int | str], error_codes: Sequence[str]
) -> dict[str, list[tuple[str, str]]]:
    """A fixed key set: every window with every listed code."""
    return {
        "status": [(w, str(int(c))) for w in windows for c in status_codes],
        "error": [(w, str(c)) for w in windows for c in error_codes],
    }


def _key_name(window: str, value: str) -> str:
    return f"{window}_{value}"


# Pairs are used while no device has more polls than this in one bucket of
# the interval join (one window envelope long), which bounds the pairs of
# any order by twice this number.
PAIR_DENSITY_LIMIT = 50_000


def max_poll_density(polls: DataFrame, windows: Mapping[str, tuple[int, int]] = DEFAULT_WINDOWS) -> int:
    """The most polls any device has in one envelope-long time bucket (one
    small aggregation job)."""
    lo, hi = _envelope(windows)
    width = max(hi - lo, MINUTE_US)
    row = (
        polls.where(F.col("creation_time").isNotNull())
        .groupBy("device_id", F.floor(epoch_micros("creation_time") / F.lit(width)).alias("_b"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.max("_n").alias("m"))
        .first()
    )
    return int(row["m"] or 0)


def choose_strategy(polls: DataFrame, windows: Mapping[str, tuple[int, int]] = DEFAULT_WINDOWS) -> str:
    """``pairs`` while the pairs of every order are bounded by
    ``PAIR_DENSITY_LIMIT`` per bucket, else ``edges``."""
    return "pairs" if max_poll_density(polls, windows) <= PAIR_DENSITY_LIMIT else "edges"


def poll_codes(polls: DataFrame, limit: int = MAX_PIVOT_KEYS) -> dict[str, list[str]]:
    """Distinct status texts and error labels in ``polls``, per family."""
    entries = F.array(
        F.struct(F.lit("status").alias("f"), code_text("status_code").alias("v")),
        F.struct(F.lit("error").alias("f"), F.coalesce(F.col("error_code"), F.lit(NO_ERROR_LABEL)).alias("v")),
    )
    rows = (
        polls.select(F.explode(entries).alias("e"))
        .select("e.*")
        .where(F.col("v").isNotNull())
        .distinct()
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise PivotKeyError(f"more than {limit} distinct status and error codes")
    codes: dict[str, list[str]] = {fam: [] for fam in FAMILIES}
    for r in rows:
        codes[r["f"]].append(r["v"])
    return {fam: sorted(v) for fam, v in codes.items()}


def window_code_sums(
    anchors: DataFrame,
    polls: DataFrame,
    codes: Mapping[str, Sequence[str]],
    windows: Mapping[str, tuple[int, int]] = DEFAULT_WINDOWS,
    match_null_keys: bool = True,
) -> DataFrame:
    """Per order with a time: polls per window in total (``<w>__all``) and per
    code (``<w>__<family><i>`` for the i-th code of ``codes[family]``), from
    running sums at the window edges (linear in polls plus orders)."""
    status = code_text("status_code")
    error = F.coalesce(F.col("error_code"), F.lit(NO_ERROR_LABEL))
    measures = {"all": F.lit(1)}
    for fam, col in (("status", status), ("error", error)):
        for i, c in enumerate(codes.get(fam, [])):
            measures[f"{fam}{i}"] = F.coalesce((col == F.lit(c)).cast("long"), F.lit(0))
    seen = {"seen_from": SEEN_FROM} if SEEN_FROM in polls.columns else {}
    return (window_seen_sums if seen else window_edge_sums)(
        anchors.select(*ANCHOR_COLUMNS),
        _poll_events(polls),
        anchor_id="order_id",
        anchor_key="device_id",
        anchor_time="order_creation_time",
        event_key="_p_device",
        event_time="creation_time",
        windows=windows,
        measures=measures,
        match_null_keys=match_null_keys,
        **seen,
    )


def _edge_window_counts(
    anchors: DataFrame,
    polls: DataFrame,
    windows: Mapping[str, tuple[int, int]],
    match_null_keys: bool,
    keys: Mapping[str, Sequence[tuple[str, str]]] | None,
    codes: Mapping[str, Sequence[str]],
) -> tuple[DataFrame, dict[str, list[str]]]:
    names = list(windows)
    sums = window_code_sums(anchors, polls, codes, windows, match_null_keys)
    index = {fam: {c: i for i, c in enumerate(codes.get(fam, []))} for fam in FAMILIES}
    if keys is None:
        sums = sums.persist(StorageLevel.MEMORY_AND_DISK)
        cols = [f"{w}__{fam}{i}" for w in names for fam in FAMILIES for i in range(len(codes.get(fam, [])))]
        seen = sums.agg(*[F.max(c).alias(c) for c in cols]).first().asDict() if cols else {}
        keys = {
            fam: sorted(
                ((w, c) for w in names for c in codes.get(fam, []) if (seen.get(f"{w}__{fam}{index[fam][c]}") or 0) > 0),
                key=lambda wc: _key_name(*wc),
            )
            for fam in FAMILIES
        }
    key_names = {fam: [_key_name(w, v) for w, v in keys.get(fam, [])] for fam in FAMILIES}
    maps = {}
    for fam in FAMILIES:
        entries = {}
        for w, v in keys.get(fam, []):
            i = index[fam].get(v)
            entries[_key_name(w, v)] = f"`{w}__{fam}{i}`" if i is not None else "0L"
        maps[f"{fam}_counts"] = counts_map_sql(entries).alias(f"{fam}_counts")
    out = sums.select(
        "order_id",
        *[F.col(f"{w}__all").alias(f"polls_{w}") for w in names],
        *maps.values(),
    )
    return out, key_names


def window_counts(
    anchors: DataFrame,
    polls: DataFrame,
    windows: Mapping[str, tuple[int, int]] = DEFAULT_WINDOWS,
    match_null_keys: bool = True,
    keys: Mapping[str, Sequence[tuple[str, str]]] | None = None,
    strategy: str = "auto",
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Per order with a time: ``polls_<w>`` totals and the maps
    ``status_counts`` and ``error_counts``.

    Returns the DataFrame and, per family, the map keys (``<w>_<code>``).
    Keys are discovered from the data unless given.

    ``strategy``: ``edges`` takes running sums per code at the window edges
    (linear in polls plus orders, however dense a device's polls are);
    ``pairs`` aggregates the (order, poll) pairs of a bucketed interval join
    (any number of codes, fastest while devices poll sparsely); ``auto``
    measures the densest device bucket and uses pairs while every order's
    pairs stay bounded (``PAIR_DENSITY_LIMIT``), else edges.
    """
    if strategy not in ("auto", "edges", "pairs"):
        raise ValueError("strategy must be 'auto', 'edges' or 'pairs'")
    if strategy == "auto" and choose_strategy(polls, windows) == "edges":
        strategy = "edges"
    if strategy == "edges":
        return _edge_window_counts(anchors, polls, windows, match_null_keys, keys, poll_codes(polls))
    return _pair_window_counts(anchors, polls, windows, match_null_keys, keys)


def _pair_window_counts(
    anchors: DataFrame,
    polls: DataFrame,
    windows: Mapping[str, tuple[int, int]],
    match_null_keys: bool,
    keys: Mapping[str, Sequence[tuple[str, str]]] | None,
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Window counts from the pairs of a bucketed interval join. The
    intermediate per (order, status, error) is persisted so that key
    discovery and the final aggregation share one join."""
    names = list(windows)
    code_counts = window_code_counts(anchors, polls, windows, match_null_keys)
    if keys is None:
        code_counts = code_counts.persist(StorageLevel.MEMORY_AND_DISK)
        keys = discover_keys(code_counts, names)
    key_names = {fam: [_key_name(w, v) for w, v in keys.get(fam, [])] for fam in FAMILIES}
    maps = {}
    for fam in FAMILIES:
        entries = {
            _key_name(w, v): f"sum(if(_{fam} = {sql_string(v)}, _n_{w}, NULL))" for w, v in keys.get(fam, [])
        }
        maps[f"{fam}_counts"] = counts_map_sql(entries)
    out = code_counts.groupBy("order_id").agg(
        *[F.sum(f"_n_{w}").cast("long").alias(f"polls_{w}") for w in names],
        *[m.alias(name) for name, m in maps.items()],
    )
    return out, key_names


def nearest_polls(anchors: DataFrame, polls: DataFrame, match_null_keys: bool = True, ties: bool = False) -> DataFrame:
    """Per order with a time: prev/next poll time and, with ``ties``, how many
    poll rows share each of those exact times (0 when there is none)."""
    ev = polls.select(F.col("device_id").alias("_p_device"), "creation_time")
    common = dict(
        anchor_id="order_id",
        anchor_key="device_id",
        anchor_time="order_creation_time",
        event_key="_p_device",
        event_time="creation_time",
        values={"ties": F.count(F.lit(1))} if ties else None,
        match_null_keys=match_null_keys,
    )
    both = asof_join(anchors.select(*ANCHOR_COLUMNS), ev, direction="both", **common)
    columns = ["order_id"]
    for side, name in (("backward", "prev"), ("forward", "next")):
        columns.append(F.col(f"{side}.match_time").alias(f"{name}_poll_time"))
        if ties:
            columns.append(F.coalesce(F.col(f"{side}.ties"), F.lit(0)).cast("long").alias(f"{name}_ties"))
    return both.select(*columns)


def _status_values(tiebreak: Column, extra: Mapping[str, Column] | None = None) -> dict[str, Column]:
    payload = F.struct(F.col("status").alias("status"), *[c.alias(n) for n, c in (extra or {}).items()])
    return {
        "pick": F.min_by(payload, tiebreak),
        "tied_rows": F.count(F.lit(1)),
        "distinct_statuses": F.count_distinct("status") + F.max(F.col("status").isNull().cast("int")),
    }


def latest_status(
    anchors: DataFrame,
    connectivity: DataFrame,
    match_null_keys: bool = True,
    tiebreak: Column | None = None,
    direction: str = "backward",
) -> DataFrame:
    """Per order with a time: the status row of the device at or before the
    order (``backward``) or at or after it (``forward``), ties on time broken
    by the lowest ``tiebreak`` (default ``seq``).

    Columns: order_id, status_time (NULL when no row qualifies), status (as
    logged, NULL when null), tied_rows, distinct_statuses, and ``run_start``
    when the input carries it.
    """
    tiebreak = tiebreak if tiebreak is not None else F.col("seq")
    extra = {"run_start": F.col("run_start")} if "run_start" in connectivity.columns else {}
    ev = connectivity.withColumn("_c_tie", tiebreak).select(
        F.col("device_id").alias("_c_device"), "creation_time", "status", "_c_tie", *extra
    )
    got = asof_join(
        anchors.select(*ANCHOR_COLUMNS),
        ev,
        anchor_id="order_id",
        anchor_key="device_id",
        anchor_time="order_creation_time",
        event_key="_c_device",
        event_time="creation_time",
        direction=direction,
        values=_status_values(F.col("_c_tie"), {k: F.col(k) for k in extra}),
        match_null_keys=match_null_keys,
    )
    d = direction
    return got.select(
        "order_id",
        F.col(f"{d}.match_time").alias("status_time"),
        F.col(f"{d}.pick.status").alias("status"),
        F.col(f"{d}.tied_rows").alias("tied_rows"),
        F.col(f"{d}.distinct_statuses").alias("distinct_statuses"),
        *[F.col(f"{d}.pick.{k}").alias(k) for k in extra],
    )


def seen_context(
    anchors: DataFrame, polls: DataFrame, connectivity: DataFrame, match_null_keys: bool = True, tiebreak: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """The nearest polls and the latest status among the rows that each order
    sees (``seen_from``), with the columns the report takes from
    ``nearest_polls`` and ``latest_status``."""
    common = dict(
        anchor_id="order_id",
        anchor_key="device_id",
        anchor_time="order_creation_time",
        event_key="_device",
        event_time="creation_time",
        seen_from=SEEN_FROM,
        match_null_keys=match_null_keys,
    )
    times = polls.select(F.col("device_id").alias("_device"), "creation_time", SEEN_FROM)
    before = latest_seen(anchors, times, **common).select("order_id", F.col("match_time").alias("prev_poll_time"))
    after = next_seen(anchors, times, **common).withColumnRenamed("match_time", "next_poll_time")
    latest = latest_seen(
        anchors,
        connectivity.withColumnRenamed("device_id", "_device"),
        tiebreak=F.col("seq") if tiebreak is None else tiebreak,
        value=F.col("status"),
        **common,
    )
    return before.join(after, "order_id", "left"), latest.select(
        "order_id", F.col("match_time").alias("status_time"), F.col("value").alias("status")
    )


def status_runs(connectivity: DataFrame, tiebreak: Sequence[str] = ("seq",)) -> DataFrame:
    """Add ``run_start`` to each status row with a time: the time of the first
    row of the unbroken run of equal statuses (NULL equal to NULL) that ends
    at it, in the device's history ordered by time and ``tiebreak``."""
    hist = running_window(
        connectivity,
        keys=["device_id"],
        time_col="creation_time",
        tiebreak=list(tiebreak),
        specs=[Running("_prev", "prev", F.col("status"))],
        keep_bucket=True,
    )
    starts = hist.withColumn(
        "_start",
        F.when(
            F.col("_prev").isNull() | ~F.col("_prev.v").eqNullSafe(F.col("status")),
            F.col("creation_time"),
        ),
    ).drop("_prev")
    return running_window(
        starts,
        keys=["device_id"],
        time_col="creation_time",
        tiebreak=list(tiebreak),
        specs=[Running("run_start", "max", F.col("_start"))],
    ).drop("_start")


def order_context_report(
    orders: DataFrame,
    polls: DataFrame,
    connectivity: DataFrame,
    *,
    windows: Mapping[str, tuple[int, int]] = DEFAULT_WINDOWS,
    match_null_keys: bool = True,
    keep_ties: bool = False,
    keys: Mapping[str, Sequence[tuple[str, str]]] | None = None,
    status_tiebreak: Column | None = None,
    strategy: str = "auto",
    check_keys: bool = False,
) -> DataFrame:
    """The order context report: one row per distinct row of ``orders``.

    Exported copies of an order are identical, so the distinct rows of
    ``orders`` are one per order_id (``check_order_key`` verifies this). Its
    columns pass through unchanged and come first. The heavy joins only see
    the distinct (order_id, device_id, order_creation_time), taken straight
    from the input so that wide columns such as notes are shuffled once. Then ``polls_<w>`` per
    window, ``status_counts``, ``error_counts``, ``prev_poll_time``,
    ``next_poll_time``, ``connectivity_time`` and ``connectivity_status``.
    Counts are 0 and maps hold 0 for every key where nothing matched; the
    status is ``UNKNOWN`` when no row qualifies or the winning row's status is
    NULL.

    ``keep_ties`` repeats each order m x n times, where m and n count the poll
    rows at exactly the previous and next poll time (1 when there is none), as
    a job that joined on every tied poll would.

    ``check_keys`` first fails on a NULL order_id or an order_id whose rows
    differ (one extra aggregation job).

    When both ``polls`` and ``connectivity`` carry ``seen_from``, each order's
    values come only from the rows that it sees (``known.order_context_as_known``).
    """
    as_seen = SEEN_FROM in polls.columns
    if as_seen != (SEEN_FROM in connectivity.columns):
        raise ValueError(f"both polls and connectivity need {SEEN_FROM}, or neither")
    if as_seen and keep_ties:
        raise ValueError("keep_ties repeats orders by all polls, not by those seen")
    if check_keys:
        check_order_key(orders)
    anchors = order_anchors(orders)
    orders = distinct_orders(orders)
    counts, key_names = window_counts(anchors, polls, windows, match_null_keys, keys, strategy)
    # Codes that differ only in case or spaces would clash as column names,
    # also where they occur in different windows.
    for names in key_names.values():
        check_clashes(sorted({n.removeprefix(f"{w}_") for n in names for w in windows if n.startswith(f"{w}_")}))
    if as_seen:
        near, latest = seen_context(anchors, polls, connectivity, match_null_keys, status_tiebreak)
    else:
        near = nearest_polls(anchors, polls, match_null_keys, ties=keep_ties)
        latest = latest_status(anchors, connectivity, match_null_keys, status_tiebreak)
    latest = latest.select(
        "order_id",
        F.col("status_time").alias("connectivity_time"),
        F.col("status").alias("_status"),
    )
    joined = orders.join(counts, "order_id", "left").join(near, "order_id", "left").join(
        latest, "order_id", "left"
    )
    cols = [F.col(c) for c in orders.columns]
    cols += [F.coalesce(F.col(f"polls_{w}"), F.lit(0).cast("long")).alias(f"polls_{w}") for w in windows]
    for fam in FAMILIES:
        name = f"{fam}_counts"
        cols.append(F.coalesce(F.col(name), zero_counts_map(key_names[fam])).alias(name))
    cols += [
        F.col("prev_poll_time"),
        F.col("next_poll_time"),
        F.col("connectivity_time"),
        F.coalesce(F.col("_status"), F.lit(UNKNOWN_STATUS)).alias("connectivity_status"),
    ]
    if keep_ties:
        repeat = F.greatest(F.coalesce("prev_ties", F.lit(1)), F.lit(1)) * F.greatest(
            F.coalesce("next_ties", F.lit(1)), F.lit(1)
        )
        joined = joined.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), repeat.cast("int"))))
    return joined.select(*cols)


# ---------------------------------------------------------------- jobs


def _tables(spark: SparkSession, data_dir: str):
    dispatches, polls, connectivity = load_dataset(spark, data_dir)
    return dispatches, polls, connectivity


def order_context_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report over the dispatches, polls and connectivity_log tables."""
    dispatches, polls, connectivity = _tables(spark, data_dir)
    return order_context_report(dispatches, polls, connectivity)


def write_order_context_report(
    spark: SparkSession, data_dir: str, out_path: str, check_keys: bool = True, replace: bool = False
) -> None:
    """Run the report over the tables in ``data_dir`` and write it as a CSV
    folder with a header (one column per map key); an earlier report at
    ``out_path`` is replaced only with ``replace``. Error codes that would make
    clashing columns fail the run, wherever they occur."""
    from aroundtime.plans.quality import check_error_codes
    from aroundtime.sources.csvio import write_report_csv

    dispatches, polls, connectivity = _tables(spark, data_dir)
    check_error_codes(polls)
    report = order_context_report(dispatches, polls, connectivity, check_keys=check_keys)
    write_report_csv(report, out_path, replace=replace)


def order_context_report_keep_ties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with one repeated row per combination of tied nearest polls."""
    dispatches, polls, connectivity = _tables(spark, data_dir)
    return order_context_report(dispatches, polls, connectivity, keep_ties=True)


def order_context_report_sql_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report where a missing device id matches nothing."""
    dispatches, polls, connectivity = _tables(spark, data_dir)
    return order_context_report(dispatches, polls, connectivity, match_null_keys=False)


def _orders_and_polls(spark: SparkSession, data_dir: str):
    dispatches = read_table(spark, data_dir, "dispatches", ANCHOR_COLUMNS)
    polls = read_table(spark, data_dir, "polls")
    return order_anchors(dispatches), polls


def _fill_counts(anchors: DataFrame, counts: DataFrame, names: Sequence[str]) -> DataFrame:
    return anchors.select("order_id").join(counts, "order_id", "left").select(
        "order_id",
        *[F.coalesce(F.col(f"polls_{w}"), F.lit(0).cast("long")).alias(f"polls_{w}") for w in names],
    )


def window_poll_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls of each order's device in the three report windows (pairs while
    devices poll sparsely, running sums at the window edges otherwise)."""
    anchors, polls = _orders_and_polls(spark, data_dir)
    if choose_strategy(polls) == "pairs":
        lo, hi = _envelope(DEFAULT_WINDOWS)
        counts = order_poll_pairs(anchors, polls, lo, hi).groupBy("order_id").agg(
            *[
                F.count_if(F.col("_offset_us").between(wlo, whi)).alias(f"polls_{w}")
                for w, (wlo, whi) in DEFAULT_WINDOWS.items()
            ]
        )
        return _fill_counts(anchors, counts, list(DEFAULT_WINDOWS))
    counts = window_edge_sums(
        anchors,
        _poll_events(polls),
        anchor_id="order_id",
        anchor_key="device_id",
        anchor_time="order_creation_time",
        event_key="_p_device",
        event_time="creation_time",
        windows=DEFAULT_WINDOWS,
        measures={"all": F.lit(1)},
    ).select("order_id", *[F.col(f"{w}__all").alias(f"polls_{w}") for w in DEFAULT_WINDOWS])
    return _fill_counts(anchors, counts, list(DEFAULT_WINDOWS))


def _family_map_job(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    anchors, polls = _orders_and_polls(spark, data_dir)
    counts, key_names = window_counts(anchors, polls)
    name = f"{family}_counts"
    return anchors.select("order_id").join(counts.select("order_id", name), "order_id", "left").select(
        "order_id", F.coalesce(F.col(name), zero_counts_map(key_names[family])).alias(name)
    )


def window_status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls per window and HTTP status code, as a map per order."""
    return _family_map_job(spark, data_dir, "status")


def window_error_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls per window and error code (WITHOUT_ERR for none), as a map per order."""
    return _family_map_job(spark, data_dir, "error")


def nearest_poll_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's previous and next poll time, at any distance."""
    anchors, polls = _orders_and_polls(spark, data_dir)
    near = nearest_polls(anchors, polls)
    return anchors.select("order_id").join(near, "order_id", "left").select(
        "order_id", "prev_poll_time", "next_poll_time"
    )


def latest_connectivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's latest connectivity status at or before the order."""
    dispatches = read_table(spark, data_dir, "dispatches", ANCHOR_COLUMNS)
    connectivity = read_table(spark, data_dir, "connectivity_log")
    anchors = order_anchors(dispatches)
    latest = latest_status(anchors, connectivity)
    return anchors.select("order_id").join(latest, "order_id", "left").select(
        "order_id",
        F.col("status_time").alias("connectivity_time"),
        F.coalesce(F.col("status"), F.lit(UNKNOWN_STATUS)).alias("connectivity_status"),
    )


def report_pivot_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pivot columns the report will have, with their order-poll pairs.

    The pairs of a key are the sum over orders of its count, so with dense
    devices they come from the running sums at the window edges instead of
    from the pairs themselves.
    """
    anchors, polls = _orders_and_polls(spark, data_dir)
    windows = list(DEFAULT_WINDOWS)
    if choose_strategy(polls) == "pairs":
        return pivot_columns(window_code_counts(anchors, polls), windows)
    codes = poll_codes(polls)
    sums = window_code_sums(anchors, polls, codes)
    entries = [
        F.struct(
            F.lit(w).alias("window"),
            F.lit(fam).alias("family"),
            F.lit(c).alias("value"),
            F.col(f"`{w}__{fam}{i}`").alias("n"),
        )
        for w in windows
        for fam in FAMILIES
        for i, c in enumerate(codes.get(fam, []))
    ]
    per_key = sums.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    return (
        per_key.groupBy("window", "family", "value")
        .agg(F.sum("n").cast("long").alias("pairs"))
        .where(F.col("pairs") > 0)
        .select(
            "window",
            "family",
            "value",
            F.concat_ws("_", "family", "window", "value").alias("column_name"),
            "pairs",
        )
    )
