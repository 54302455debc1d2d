"""Index collection jobs and reports, each a function of a capture export folder.

``collect_index_metrics`` is the scheduled collection: it keeps the rows that
arrived, writes new snapshot rows to an append-only log partitioned by capture
week and a new complete history version, never overwriting the version it read. Reports read the
stored history when given its warehouse, and otherwise compute history in
the same plan from the captures they are given.

Every job reads whole tables; bounds such as ``as_of`` default to the latest
capture in the data, never to the clock.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.operators import history as hist
from dbpulse.operators import reports
from dbpulse.operators.snapshot import index_identity, index_snapshot
from dbpulse.plans import store
from dbpulse.plans.warehouse import IndexWarehouse, in_scope, policy_scopes
from dbpulse.schemas import INDEX_HISTORY_COLUMNS, INDEX_SNAPSHOT_COLUMNS
from dbpulse.session import work_folder
from dbpulse.sources.captures import Captures, capture_midpoint, latest_capture, load_captures

def captures_of(spark: SparkSession, source: str, warehouse: str | None = None) -> Captures:
    """The capture tables landed in ``warehouse`` when given, else those of the export folder."""
    return load_captures(spark, source) if warehouse is None else IndexWarehouse(spark, warehouse).captures()


def history_of(spark: SparkSession, cat: Captures, warehouse: str | None = None) -> DataFrame:
    """The stored history of ``warehouse`` when given and written, else history built from ``cat``."""
    stored = None if warehouse is None else IndexWarehouse(spark, warehouse).history()
    return hist.fold_index_history(index_snapshot(cat)) if stored is None else stored.select(*INDEX_HISTORY_COLUMNS)


def reread_history_of(spark: SparkSession, cat: Captures, warehouse: str | None = None) -> DataFrame:
    """``history_of`` for reports that read it several times: history built from ``cat`` is written once and read from there."""
    history = history_of(spark, cat, warehouse)
    if warehouse is not None and IndexWarehouse(spark, warehouse).history() is not None:
        return history
    return spark.read.schema(history.schema).parquet(store.write_version(history, work_folder(spark, "index-history")))


def collect_index_metrics(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    selector: str | None = "ALL",
    databases: Iterable[str] | None = None,
) -> DataFrame:
    """Fold all captures of all servers into index history and store it.

    Returns the new history version. ``warehouse`` defaults to a new folder
    under the session's checkpoint folder.
    """
    wh = IndexWarehouse(spark, warehouse or work_folder(spark, "index-warehouse"))
    return wh.merge(load_captures(spark, source), selector, databases)


def collect_index_metrics_one_database(
    spark: SparkSession, source: str, database: str = "Sales", warehouse: str | None = None, selector: str | None = "ALL"
) -> DataFrame:
    """Collect index history of one named database (exact name) on every server."""
    return collect_index_metrics(spark, source, warehouse, selector, [database])


# Databases left out of a fleet's collection, and the index types kept per database.
EXCLUDED_DATABASES = ("Staging",)
DATABASE_POLICY = {"Sales": "ALL", "Billing": "CLUSTERED,NONCLUSTERED"}


def collect_index_metrics_by_policy(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    excluded: Iterable[str] = EXCLUDED_DATABASES,
    policy: dict[str, str] | None = None,
    selector: str | None = "ALL,-HEAP",
) -> DataFrame:
    """Collect index history without the ``excluded`` databases, for the index types chosen per database.

    ``policy`` gives a selector for each named database, and ``selector`` serves all others. The
    rows merge into the same stored history as every collection; returned are those that the policy covers.
    """
    scopes = policy_scopes(excluded, DATABASE_POLICY if policy is None else policy, selector)
    wh = IndexWarehouse(spark, warehouse or work_folder(spark, "index-warehouse"))
    return wh.collect(load_captures(spark, source), scopes).where(in_scope(scopes))


def import_stored_history(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Lifetime usage of every index, with the history that servers kept before fleet collection began.

    The exported rows are kept beside the collected history, marked as imported.
    """
    wh, cat = IndexWarehouse(spark, warehouse or work_folder(spark, "index-warehouse")), load_captures(spark, source)
    return hist.lifetime_usage(wh.merge(cat), wh.import_history(cat.stored_index_metrics))


def merge_index_history(
    spark: SparkSession, source: str, cutoff: dt.datetime | Column | None = None, warehouse: str | None = None
) -> DataFrame:
    """Build history from captures before ``cutoff``, then merge the captures at or after it.

    The result equals a collection over all captures. ``cutoff`` defaults
    to the midpoint of the polled span.
    """
    wh = IndexWarehouse(spark, warehouse or work_folder(spark, "index-warehouse"))
    cut = cutoff if cutoff is not None else capture_midpoint(load_captures(spark, source))
    wh.merge(load_captures(spark, source, before=cut))
    return wh.merge(load_captures(spark, source, since=cut))


def index_history_as_of(spark: SparkSession, source: str, as_of: dt.datetime | Column | None = None) -> DataFrame:
    """History exactly as known at ``as_of``: only rows captured and landed by then.

    ``as_of`` defaults to two weeks before the latest capture.
    """
    moment = as_of if as_of is not None else latest_capture(load_captures(spark, source)) - F.make_dt_interval(F.lit(14))
    return hist.fold_index_history(index_snapshot(load_captures(spark, source, until=moment, landed_by=moment)))


def snapshot(spark: SparkSession, source: str, selector: str | None = "ALL") -> DataFrame:
    """Index snapshot rows of every capture."""
    return index_snapshot(load_captures(spark, source), selector).select(*INDEX_SNAPSHOT_COLUMNS)


def identity(spark: SparkSession, source: str) -> DataFrame:
    return index_identity(index_snapshot(load_captures(spark, source)))


def index_totals(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return reports.index_totals(history_of(spark, captures_of(spark, source, warehouse), warehouse))


def current_index_usage(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    cat = captures_of(spark, source, warehouse)
    return reports.current_index_usage(history_of(spark, cat, warehouse), cat.instance_polls)


def current_index_details(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    cat = captures_of(spark, source, warehouse)
    return reports.current_index_details(history_of(spark, cat, warehouse), cat.instance_polls)


def rarely_used_indexes(
    spark: SparkSession, source: str, ratio: float = 0.25, warehouse: str | None = None
) -> DataFrame:
    cat = captures_of(spark, source, warehouse)
    return reports.rarely_used_indexes(history_of(spark, cat, warehouse), cat.instance_polls, ratio)


def index_scripts(
    spark: SparkSession,
    source: str,
    as_of: dt.datetime | Column | None = None,
    days: int = 5,
    warehouse: str | None = None,
) -> DataFrame:
    cat = captures_of(spark, source, warehouse)
    moment = as_of if as_of is not None else latest_capture(cat)
    return reports.index_scripts(history_of(spark, cat, warehouse), cat.instance_polls, moment, days)


def unused_indexes(spark: SparkSession, source: str, min_checks: int = 7, warehouse: str | None = None) -> DataFrame:
    cat = captures_of(spark, source, warehouse)
    return reports.unused_indexes(reread_history_of(spark, cat, warehouse), cat.instance_polls, min_checks)
