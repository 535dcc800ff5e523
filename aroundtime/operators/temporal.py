"""Time-relative joins: interval join, as-of join and window edge counts.

All three match an anchor (an order) with events (polls, status rows) of the
same entity by time offset. None builds all pairs of an entity's history:

* ``interval_join`` equi-joins on (key, time bucket) with the exact range as a
  residual, so only events near the anchor meet it.
* ``asof_join`` runs a bucketed running max/min over anchors and events
  together (``sequence.running_window``), a sort-based plan that never pairs
  rows at all.
* ``window_edge_counts`` counts events in wide windows as differences of
  running counts at the window edges; its cost does not grow with window
  width.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aroundtime.functions.timecols import epoch_micros
from aroundtime.operators.keys import key_equal, with_key
from aroundtime.operators.sequence import BUCKET_SECONDS, Running, bucket_of, running_window

MINUTE_US = 60_000_000


def interval_join(
    anchors: DataFrame,
    events: DataFrame,
    *,
    anchor_key: str,
    anchor_time: str,
    event_key: str,
    event_time: str,
    lo_us: int,
    hi_us: int,
    match_null_keys: bool = True,
    bucket_us: int | None = None,
) -> DataFrame:
    """Pairs of anchor and event with equal keys and offset in [lo, hi].

    ``offset = event_time - anchor_time``, exact to the microsecond; both ends
    are included. Anchors and events must not share column names apart from
    the key and time columns they name. The result has every column of both
    inputs plus ``_offset_us`` (long microseconds); repeated event rows give
    repeated pairs. Rows with a NULL time match nothing.

    Plan: events fall in one bucket of width ``bucket_us`` (default: the
    window length, hi - lo); an anchor is exploded into the buckets its window
    touches (at most two at the default width). The equi-join on (key, bucket)
    is a sort-merge or broadcast join chosen by Spark; AQE splits a skewed
    (busy key, bucket) partition.
    """
    if hi_us < lo_us:
        raise ValueError("window upper end lies before its lower end")
    width = bucket_us or max(hi_us - lo_us, MINUTE_US)
    a = (
        with_key(anchors.where(F.col(anchor_time).isNotNull()), anchor_key, "_ij_a", match_null_keys)
        .withColumn("_ij_a_us", epoch_micros(anchor_time))
        .withColumn(
            "_ij_b",
            F.explode(
                F.sequence(
                    F.floor((F.col("_ij_a_us") + F.lit(lo_us)) / F.lit(width)).cast("long"),
                    F.floor((F.col("_ij_a_us") + F.lit(hi_us)) / F.lit(width)).cast("long"),
                )
            ),
        )
    )
    e = (
        with_key(events.where(F.col(event_time).isNotNull()), event_key, "_ij_e", match_null_keys)
        .withColumn("_ij_e_us", epoch_micros(event_time))
        .withColumn("_ij_eb", F.floor(F.col("_ij_e_us") / F.lit(width)).cast("long"))
    )
    offset = F.col("_ij_e_us") - F.col("_ij_a_us")
    cond = key_equal("_ij_a", "_ij_e") & (F.col("_ij_b") == F.col("_ij_eb")) & offset.between(lo_us, hi_us)
    helper = ["_ij_a_k", "_ij_a_kn", "_ij_a_us", "_ij_b", "_ij_e_k", "_ij_e_kn", "_ij_e_us", "_ij_eb"]
    return a.join(e, cond, "inner").withColumn("_offset_us", offset).drop(*helper)


def asof_join(
    anchors: DataFrame,
    events: DataFrame,
    *,
    anchor_id: str,
    anchor_key: str,
    anchor_time: str,
    event_key: str,
    event_time: str,
    direction: str,
    values: Mapping[str, Column] | None = None,
    least: Column | None = None,
    match_null_keys: bool = True,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """For each anchor, the nearest event time at or before (``backward``),
    at or after (``forward``) the anchor time, or both (``both``), with
    per-time aggregates of the events.

    With ``values`` events are first grouped by (key, time); they are aggregate
    expressions over the events sharing that time (for example a count of
    tied rows, or ``min_by(status, seq)`` to break ties by sequence). The
    result has one row per anchor with a non-NULL time: ``anchor_id`` and a
    struct column ``backward`` and/or ``forward`` holding ``match_time``
    (NULL when no event qualifies) and one field per value. Equality counts
    on both sides; there is no distance limit. ``both`` shares one shuffle
    between the two directions. ``least``, a whole number of each event, adds the
    field ``least``: its smallest value at that time, found without grouping.

    Anchors with a NULL time, and with ``match_null_keys=False`` a NULL key,
    are left out; callers left-join the result to their anchors.
    """
    if direction not in ("backward", "forward", "both"):
        raise ValueError("direction must be 'backward', 'forward' or 'both'")
    values = dict(values or {})
    if values and least is not None:
        raise ValueError("give either values or least")
    ev = with_key(events.where(F.col(event_time).isNotNull()), event_key, "_aj", match_null_keys)
    ev = ev.withColumn("_aj_t", F.col(event_time))
    if values:
        ev = ev.groupBy("_aj_k", "_aj_kn", "_aj_t").agg(*[expr.alias(f"_aj_v_{name}") for name, expr in values.items()])
    # Events sort before anchors at equal time in both directions, so "at or
    # before" and "at or after" both include them.
    ev = ev.select(
        "_aj_k",
        "_aj_kn",
        "_aj_t",
        F.lit(0).alias("_aj_kind"),
        F.lit(None).cast(anchors.schema[anchor_id].dataType).alias("_aj_id"),
        *[f"_aj_v_{name}" for name in values],
        *([] if least is None else [least.cast("long").alias("_aj_least")]),
    )
    an = with_key(anchors.where(F.col(anchor_time).isNotNull()), anchor_key, "_aj", match_null_keys)
    an = an.select(
        "_aj_k",
        "_aj_kn",
        F.col(anchor_time).alias("_aj_t"),
        F.lit(1).alias("_aj_kind"),
        F.col(anchor_id).alias("_aj_id"),
    )
    fields = [F.col("_aj_t").alias("match_time"), *[F.col(f"_aj_v_{name}").alias(name) for name in values]]
    before, after = [], []
    if least is not None:  # the smallest number is the greatest with its sign turned
        number = F.col("_aj_least")
        before = [number.isNotNull().alias("given"), (-number).alias("least")]
        after = [number.isNull().alias("missing"), number.alias("least")]
    is_event = F.col("_aj_kind") == 0
    specs = []
    if direction in ("backward", "both"):
        specs.append(Running("backward", "max", F.when(is_event, F.struct(*fields, *before))))
    if direction in ("forward", "both"):
        specs.append(Running("forward", "min", F.when(is_event, F.struct(*fields, *after)), reverse=True))
    carried = running_window(
        ev.unionByName(an, allowMissingColumns=True),
        keys=["_aj_k", "_aj_kn"],
        time_col="_aj_t",
        peers=["_aj_kind"],
        specs=specs,
        bucket_seconds=bucket_seconds,
    )
    found = {s.name: F.col(s.name) for s in specs}
    if before and "backward" in found:
        found["backward"] = F.col("backward").withField("least", -F.col("backward.least"))
    return carried.where(F.col("_aj_kind") == 1).select(
        F.col("_aj_id").alias(anchor_id), *[c.alias(name) for name, c in found.items()]
    )


def window_edge_counts(
    anchors: DataFrame,
    events: DataFrame,
    *,
    anchor_id: str,
    anchor_key: str,
    anchor_time: str,
    event_key: str,
    event_time: str,
    windows: Mapping[str, tuple[int, int]],
    match_null_keys: bool = True,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Count events per anchor in closed windows [lo, hi] of offsets (us).

    Returns ``anchor_id`` and one long column per window (see
    ``window_edge_sums``).
    """
    sums = window_edge_sums(
        anchors,
        events,
        anchor_id=anchor_id,
        anchor_key=anchor_key,
        anchor_time=anchor_time,
        event_key=event_key,
        event_time=event_time,
        windows=windows,
        measures={"n": F.lit(1)},
        match_null_keys=match_null_keys,
        bucket_seconds=bucket_seconds,
    )
    return sums.select(anchor_id, *[F.col(f"{w}__n").alias(w) for w in windows])


def window_edge_sums(
    anchors: DataFrame,
    events: DataFrame,
    *,
    anchor_id: str,
    anchor_key: str,
    anchor_time: str,
    event_key: str,
    event_time: str,
    windows: Mapping[str, tuple[int, int]],
    measures: Mapping[str, Column],
    match_null_keys: bool = True,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Sum event measures per anchor over closed windows [lo, hi] of offsets.

    sum over [t + lo, t + hi] = S_le(t + hi) - S_lt(t + lo), where S_le(x)
    sums the key's events at or before x and S_lt(x) those strictly before.
    Each distinct window edge becomes a probe row; events (pre-aggregated per
    key and time) and probes are sorted together per (key, bucket) and the
    running sums are read at every probe. Work is linear in events plus
    anchors, whatever the window width or the density of a key's events, and
    no (anchor, event) pair is built.

    ``measures`` are numeric expressions over the events (``lit(1)`` counts
    them). Returns ``anchor_id`` and one long column ``<window>__<measure>``
    per window and measure, for anchors with a non-NULL time (and key, unless
    NULL keys match).
    """
    mnames = list(measures)
    edges: dict[tuple[int, int], str] = {}
    for name, (lo, hi) in windows.items():
        if hi < lo:
            raise ValueError(f"window {name}: upper end lies before its lower end")
        # kind 0 sorts before events at equal time (strictly before),
        # kind 2 after them (at or before).
        for edge in ((lo, 0), (hi, 2)):
            edges.setdefault(edge, f"e{len(edges)}")
    probes = [
        F.struct(F.lit(p).alias("p"), F.lit(d).alias("d"), F.lit(kind).alias("kind"))
        for (d, kind), p in edges.items()
    ]
    an = with_key(anchors.where(F.col(anchor_time).isNotNull()), anchor_key, "_we", match_null_keys)
    an = an.select(
        F.col(anchor_id).alias("_we_id"),
        "_we_k",
        "_we_kn",
        epoch_micros(anchor_time).alias("_we_us"),
        F.explode(F.array(*probes)).alias("_we_p"),
    ).select(
        "_we_id",
        "_we_k",
        "_we_kn",
        F.col("_we_p.p").alias("_we_probe"),
        (F.col("_we_us") + F.col("_we_p.d")).alias("_we_x"),
        F.col("_we_p.kind").alias("_we_kind"),
        *[F.lit(0).cast("long").alias(f"_we_m{i}") for i in range(len(mnames))],
    )
    ev = with_key(events.where(F.col(event_time).isNotNull()), event_key, "_we", match_null_keys)
    ev = ev.groupBy("_we_k", "_we_kn", epoch_micros(event_time).alias("_we_x")).agg(
        *[F.sum(measures[m].cast("long")).alias(f"_we_m{i}") for i, m in enumerate(mnames)]
    )
    ev = ev.select(
        F.lit(None).cast(anchors.schema[anchor_id].dataType).alias("_we_id"),
        "_we_k",
        "_we_kn",
        F.lit(None).cast("string").alias("_we_probe"),
        "_we_x",
        F.lit(1).alias("_we_kind"),
        *[f"_we_m{i}" for i in range(len(mnames))],
    )
    running = _running_on_micros(ev.unionByName(an), len(mnames), bucket_seconds)
    got = running.where(F.col("_we_probe").isNotNull())
    outs = []
    for name, (lo, hi) in windows.items():
        lo_p, hi_p = edges[(lo, 0)], edges[(hi, 2)]
        for i, m in enumerate(mnames):
            outs.append((_at_probe(hi_p, i) - _at_probe(lo_p, i)).cast("long").alias(f"{name}__{m}"))
    return got.groupBy("_we_id").agg(*outs).withColumnRenamed("_we_id", anchor_id)


def _at_probe(probe: str, i: int) -> Column:
    return F.max(F.when(F.col("_we_probe") == probe, F.col(f"_we_c{i}")))


def _running_on_micros(both: DataFrame, measures: int, bucket_seconds: int) -> DataFrame:
    """Running sums of ``_we_m<i>`` along ``_we_x`` (micros) per key, bucketed
    as in ``sequence.running_window``: a carry row per (key, bucket) holds the
    sums of all earlier buckets."""
    data = both.withColumn("_we_b", bucket_of(F.col("_we_x"), bucket_seconds))
    cols = [f"_we_m{i}" for i in range(measures)]
    summary = data.groupBy("_we_k", "_we_kn", "_we_b").agg(*[F.sum(c).alias(c) for c in cols])
    earlier = (
        Window.partitionBy("_we_k", "_we_kn")
        .orderBy("_we_b")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = summary.select(
        "_we_k",
        "_we_kn",
        "_we_b",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast("long").alias(c) for c in cols],
        F.lit(-1).alias("_we_kind"),
    )
    rows = data.unionByName(carry, allowMissingColumns=True)
    frame = (
        Window.partitionBy("_we_k", "_we_kn", "_we_b")
        .orderBy(F.col("_we_kind") >= 0, "_we_x", "_we_kind")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns({f"_we_c{i}": F.sum(c).over(frame) for i, c in enumerate(cols)})
