"""Jobs that change what a warehouse keeps: thin its usage log, and withdraw wrongly exported polls.

Both first collect the captures under ``source`` that the warehouse lacks. Without a
``warehouse`` they work in a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from dbpulse.operators.history import withdrawal_changes
from dbpulse.plans.warehouse import FileWarehouse, IndexWarehouse
from dbpulse.session import work_folder
from dbpulse.sources.captures import load_captures

# The polls to withdraw by default: server, first moment, and the moment before which they end.
WITHDRAWN_SPANS = (("SQLHUB-000\\SHARED", dt.datetime(2026, 11, 15), dt.datetime(2026, 12, 1)),)


def compact_usage_log(spark: SparkSession, source: str, days: int = 30, warehouse: str | None = None) -> DataFrame:
    """Keep each index's usage at every capture of the last ``days``, and once a week before that.

    No read or update is lost. Index history is left as it is.
    """
    index = IndexWarehouse(spark, warehouse or work_folder(spark, "index-warehouse"))
    index.merge(load_captures(spark, source))
    return index.compact_usage(days)


def withdraw_captures(
    spark: SparkSession,
    source: str,
    spans: Iterable[tuple[str, dt.datetime, dt.datetime]] = WITHDRAWN_SPANS,
    warehouse: str | None = None,
) -> DataFrame:
    """Take the polls of each (server, since, before) out of the stored histories, as if never collected.

    Returned are the index history rows in which a withdrawn poll had counted. Copies of
    withdrawn polls that are exported again later stay out.
    """
    root = warehouse or work_folder(spark, "fleet-warehouse")
    cat, index = load_captures(spark, source), IndexWarehouse(spark, root)
    before = index.merge(cat)
    FileWarehouse(spark, root).collect(cat)
    return withdrawal_changes(before, index.withdraw(spans))
