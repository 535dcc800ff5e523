"""The order context report as it was known when each order was dispatched.

Rows arrive late, so the report of a past order holds polls and statuses that
nobody knew at the time. Models and alerts that act at dispatch must not learn
from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aroundtime.functions.timecols import epoch_micros
from aroundtime.plans.report import SEEN_FROM, order_context_report
from aroundtime.sources.tables import load_dataset


def order_context_as_known(
    orders: DataFrame, polls: DataFrame, connectivity: DataFrame, delay_us: int = 0, **options
) -> DataFrame:
    """The report of each order from the rows received up to ``delay_us`` after
    the order was created; ``options`` are those of ``order_context_report``.

    With a delay beyond the last arrival it is the order context report.
    """

    def seen(rows: DataFrame) -> DataFrame:
        return rows.withColumn(SEEN_FROM, epoch_micros("received_at") - F.lit(delay_us))

    return order_context_report(orders, seen(polls), seen(connectivity), **options)


def order_context_as_known_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of every order's device when the order was created."""
    return order_context_as_known(*load_dataset(spark, data_dir))
