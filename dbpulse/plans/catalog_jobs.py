"""Catalog-level jobs of a capture export folder: measures, scripts, scope and monitoring.

Each is a function of ``(spark, source)`` that reads the whole export under
its declared schemas (copies of re-sent rows collapse on read) and returns
the operator's DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from dbpulse.operators import copies, estate, measures, monitoring, scope, scripts
from dbpulse.operators.snapshot import index_snapshot
from dbpulse.sources.captures import load_captures


def select_databases(
    spark: SparkSession,
    source: str,
    purpose: str = "index",
    only: Iterable[str] | None = None,
    exclude: Iterable[str] | None = None,
) -> DataFrame:
    return scope.select_databases(load_captures(spark, source).raw("database_list"), purpose, only, exclude)


def index_row_counts(spark: SparkSession, source: str) -> DataFrame:
    return measures.index_row_counts(load_captures(spark, source).partition_list)


def index_sizes(spark: SparkSession, source: str) -> DataFrame:
    return measures.index_sizes(load_captures(spark, source).partition_pages)


def index_usage(spark: SparkSession, source: str) -> DataFrame:
    cat = load_captures(spark, source)
    return measures.index_usage(cat.index_list, cat.index_usage_counters)


def database_generations(spark: SparkSession, source: str) -> DataFrame:
    cat = load_captures(spark, source)
    return measures.database_generations(cat.database_list, cat.restore_events)


def index_column_lists(spark: SparkSession, source: str) -> DataFrame:
    return scripts.index_column_lists(load_captures(spark, source).index_column_list)


def index_options(spark: SparkSession, source: str) -> DataFrame:
    cat = load_captures(spark, source)
    return scripts.index_options(cat.index_list, cat.partition_list)


def index_create_scripts(spark: SparkSession, source: str) -> DataFrame:
    cat = load_captures(spark, source)
    return scripts.index_create_scripts(
        cat.index_list, cat.object_list, cat.index_column_list, cat.partition_list, cat.filegroup_list
    )


def index_drop_scripts(spark: SparkSession, source: str) -> DataFrame:
    cat = load_captures(spark, source)
    return scripts.index_drop_scripts(cat.index_list, cat.object_list, cat.database_list)


def server_epochs(spark: SparkSession, source: str) -> DataFrame:
    return monitoring.server_epochs(load_captures(spark, source).instance_polls)


def database_restores(spark: SparkSession, source: str) -> DataFrame:
    return monitoring.database_restores(load_captures(spark, source).restore_events)


def database_inventory(spark: SparkSession, source: str) -> DataFrame:
    cat = load_captures(spark, source)
    return monitoring.database_inventory(cat.database_list, cat.restore_events)


def capture_completeness(spark: SparkSession, source: str) -> DataFrame:
    return monitoring.capture_completeness(load_captures(spark, source))


def capture_gaps(spark: SparkSession, source: str) -> DataFrame:
    return monitoring.capture_gaps(load_captures(spark, source).instance_polls)


def late_captures(spark: SparkSession, source: str, threshold_hours: float = 24) -> DataFrame:
    return monitoring.late_captures(load_captures(spark, source), threshold_hours)


def catalog_orphans(spark: SparkSession, source: str) -> DataFrame:
    return monitoring.catalog_orphans(load_captures(spark, source))


def disabled_and_hypothetical_indexes(spark: SparkSession, source: str) -> DataFrame:
    cat = load_captures(spark, source)
    return estate.disabled_and_hypothetical_indexes(cat.index_list, cat.object_list, cat.database_list)


def heap_tables(spark: SparkSession, source: str) -> DataFrame:
    return estate.heap_tables(index_snapshot(load_captures(spark, source)))


def counter_resets(spark: SparkSession, source: str) -> DataFrame:
    cat = load_captures(spark, source)
    return estate.counter_resets(cat.index_list, cat.index_usage_counters, cat.instance_polls)


def database_copy_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Where each restored database's data first came from, through copies of copies."""
    cat = load_captures(spark, source)
    return copies.database_copy_lineage(cat.restore_events, cat.restore_sources)
