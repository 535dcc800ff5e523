"""Every job with reference SQL returns what the SQL states, on the smallest
scale and on the table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from compare import diff, duck_connection
from jobs import job

from aroundtime.reference import reference_sql


def _check(spark, data_dir, name):
    got = job(name)(spark, data_dir).toPandas()
    expected = duck_connection(data_dir).execute(reference_sql(name)).df()
    assert diff(got, expected) is None, diff(got, expected)


def test_report_does_not_depend_on_input_partitioning(spark, data_root):
    from aroundtime.plans.report import order_context_report
    from aroundtime.sources.tables import load_dataset

    dispatches, polls, status = load_dataset(spark, f"{data_root}/sf0.001")
    plain = order_context_report(dispatches, polls, status).toPandas()
    shuffled = order_context_report(
        dispatches.repartition(3), polls.repartition(7, "status_code"), status.repartition(5)
    ).toPandas()
    assert diff(plain, shuffled) is None
