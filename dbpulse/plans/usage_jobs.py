"""Index usage analysis jobs, each a function of a capture export folder.

Each reads the stored log and history of ``warehouse`` when given one, and
otherwise builds them in the same plan from the whole export.
Time bounds default to the latest capture in the data, never to the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession

from dbpulse.operators import activity, definitions, lineage, reports, restores, usage
from dbpulse.operators.snapshot import index_snapshot
from dbpulse.plans import store
from dbpulse.plans.index_jobs import captures_of, reread_history_of
from dbpulse.plans.warehouse import IndexWarehouse
from dbpulse.session import work_folder
from dbpulse.sources.captures import Captures, latest_capture, load_captures


def _snapshot(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return index_snapshot(load_captures(spark, source)) if warehouse is None else IndexWarehouse(spark, warehouse).snapshot_log()


def index_usage_deltas(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return usage.index_usage_deltas(_snapshot(spark, source, warehouse))


def index_usage_trend(
    spark: SparkSession, source: str, as_of: dt.datetime | Column | None = None, days: int = 7, warehouse: str | None = None
) -> DataFrame:
    cat = captures_of(spark, source, warehouse)
    moment = as_of if as_of is not None else latest_capture(cat)
    return usage.index_usage_trend(usage.index_usage_deltas(_snapshot(spark, source, warehouse)), moment, days)


def index_last_read(spark: SparkSession, source: str, as_of: dt.datetime | Column | None = None, warehouse: str | None = None) -> DataFrame:
    cat = captures_of(spark, source, warehouse)
    moment = as_of if as_of is not None else latest_capture(cat)
    return usage.index_last_read(_snapshot(spark, source, warehouse), moment)


def top_used_indexes(spark: SparkSession, source: str, k: int = 10, warehouse: str | None = None) -> DataFrame:
    return usage.top_used_indexes(_snapshot(spark, source, warehouse), k)


def _unused(spark: SparkSession, source: str, min_checks: int = 7, warehouse: str | None = None) -> DataFrame:
    cat = captures_of(spark, source, warehouse)
    return reports.unused_indexes(reread_history_of(spark, cat, warehouse), cat.instance_polls, min_checks)


def largest_unused_indexes(spark: SparkSession, source: str, k: int = 10, min_checks: int = 7, warehouse: str | None = None) -> DataFrame:
    return usage.largest_unused_indexes(_unused(spark, source, min_checks, warehouse), k)


def unused_index_space(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return usage.unused_index_space(_unused(spark, source, warehouse=warehouse))


def index_usage_by_database(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    cat = captures_of(spark, source, warehouse)
    return usage.index_usage_by_database(reread_history_of(spark, cat, warehouse), cat.instance_polls)


def fleet_index_summary(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    cat = captures_of(spark, source, warehouse)
    history = reread_history_of(spark, cat, warehouse)
    by_database = usage.index_usage_by_database(history, cat.instance_polls)
    return usage.fleet_index_summary(by_database, reports.unused_indexes(history, cat.instance_polls))


def index_size_growth(
    spark: SparkSession,
    source: str,
    start: dt.datetime | Column | None = None,
    end: dt.datetime | Column | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Growth over ``[start, end]``; by default over the whole recorded span."""
    return usage.index_size_growth(_snapshot(spark, source, warehouse), start, end)


def index_definition_changes(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return usage.index_definition_changes(_snapshot(spark, source, warehouse))


def index_change_impact(spark: SparkSession, source: str, days: int = 7, warehouse: str | None = None) -> DataFrame:
    """Usage and size of each index around every change of its definition."""
    return usage.index_change_impact(_snapshot(spark, source, warehouse), days)


def daily_table_activity(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Reads and writes of every table on each calendar day."""
    return activity.daily_table_activity(_snapshot(spark, source, warehouse))


def restored_index_audit(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """What each restore did to a database's indexes, with the scripts to put them back."""
    return restores.restored_index_audit(_snapshot(spark, source, warehouse))


def index_cleanup_plan(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Indexes that can be dropped together, with the index that takes over and scripts to drop and restore."""
    indexes = definitions.cleanup_candidates(_snapshot(spark, source, warehouse), captures_of(spark, source, warehouse).index_column_list)
    # Written once: the plan compares the candidates with each other and would build them again each time.
    written = store.write_version(indexes, work_folder(spark, "cleanup-candidates"))
    return definitions.cleanup_plan_of(spark.read.schema(indexes.schema).parquet(written))


def approx_read_quantiles(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return usage.approx_read_quantiles(usage.index_usage_deltas(_snapshot(spark, source, warehouse)))


def approx_distinct_definitions(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return usage.approx_distinct_definitions(_snapshot(spark, source, warehouse))


def duplicate_indexes(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    cat = captures_of(spark, source, warehouse)
    return definitions.duplicate_indexes(_snapshot(spark, source, warehouse), cat.index_column_list)


def overlapping_indexes(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    cat = captures_of(spark, source, warehouse)
    return definitions.overlapping_indexes(_snapshot(spark, source, warehouse), cat.index_column_list)


def export_index_scripts(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write one script file per server and database under ``target``; return the scripted rows.

    ``target`` defaults to a new folder under the session's checkpoint folder.
    """
    scripts = definitions.index_scripts_at_latest(_snapshot(spark, source))
    definitions.write_script_files(scripts, target or work_folder(spark, "index-scripts"))
    return scripts


def index_lineage(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return lineage.index_lineage(_snapshot(spark, source, warehouse))


def index_usage_clusters(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Usage profile of every index over its recorded life."""
    return usage.index_usage_profiles(usage.index_usage_deltas(_snapshot(spark, source, warehouse)))
