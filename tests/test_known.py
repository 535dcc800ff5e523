"""The report as known at dispatch, against a direct computation on made-up
rows: a busy device, late arrivals, clocks that run ahead, missing values."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from compare import diff

from aroundtime.plans.known import order_context_as_known
from aroundtime.plans.report import DEFAULT_WINDOWS, order_context_report
from aroundtime.sources.tables import load_dataset

START = datetime(2024, 1, 1, 22)
MINUTE = timedelta(minutes=1)


def _rows(rng, n, make):
    rows = []
    for seq in range(n):
        device = rng.choice(["busy", "busy", "busy", "calm", None])
        created = rng.choice([None, *[START + rng.randrange(300) * MINUTE] * 12])
        lag = rng.choice([0, 0, 1, 5, 90, -30, -5000]) * MINUTE
        rows.append(make(seq, device, created, (created or START) + lag))
    return rows + rows[:5]


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(7)
    polls = _rows(rng, 400, lambda s, d, c, r: (s, d, c, rng.choice([200, 500, None]), rng.choice([None, "TIMEOUT"]), r))
    status = _rows(rng, 80, lambda s, d, c, r: (s, d, c, rng.choice(["ONLINE", "OFFLINE", None]), r))
    orders = _rows(rng, 60, lambda s, d, c, r: (s, d, c, "app", None, None))
    return orders, polls, status


def _expected(orders, polls, status, delay):
    found = {}
    for order_id, device, t, *_ in set(orders):
        def seen(rows):
            return [r for r in rows if t and r[1] == device and r[2] and r[-1] <= t + delay]

        mine = seen(polls)
        logged = sorted((r for r in seen(status) if r[2] <= t), key=lambda r: (r[2], -r[0]))
        counts = [sum(lo <= (r[2] - t) / timedelta(microseconds=1) <= hi for r in mine) for lo, hi in DEFAULT_WINDOWS.values()]
        failed = sum(r[4] == "TIMEOUT" and timedelta(0) <= t - r[2] <= 60 * MINUTE for r in mine)
        found[order_id] = (
            *counts,
            failed,
            max((r[2] for r in mine if r[2] <= t), default=None),
            min((r[2] for r in mine if r[2] >= t), default=None),
            logged[-1][2] if logged else None,
            (logged[-1][3] if logged else None) or "UNKNOWN",
        )
    return found


def test_with_a_long_delay_it_is_the_plain_report(spark, data_root):
    tables = load_dataset(spark, f"{data_root}/odd")
    late = order_context_as_known(*tables, delay_us=40 * 365 * 86_400_000_000)
    assert diff(late.toPandas(), order_context_report(*tables).toPandas()) is None
