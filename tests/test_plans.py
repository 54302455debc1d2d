"""Plan checks: no row-at-a-time Python, no cartesian or nested-loop joins, filters reach the scans."""

from __future__ import annotations

import pytest

from conftest import data_dir
from dbpulse.plans import catalog_jobs, file_jobs, index_jobs, usage_jobs

LAZY_JOBS = [
    catalog_jobs.select_databases, catalog_jobs.index_row_counts, catalog_jobs.index_sizes,
    catalog_jobs.index_usage, catalog_jobs.database_generations, catalog_jobs.index_column_lists,
    catalog_jobs.index_options, catalog_jobs.index_create_scripts, catalog_jobs.index_drop_scripts,
    catalog_jobs.server_epochs, catalog_jobs.database_restores, catalog_jobs.database_inventory,
    catalog_jobs.capture_completeness, catalog_jobs.capture_gaps, catalog_jobs.late_captures,
    catalog_jobs.catalog_orphans, catalog_jobs.disabled_and_hypothetical_indexes, catalog_jobs.heap_tables,
    catalog_jobs.counter_resets, index_jobs.snapshot, index_jobs.identity, index_jobs.index_totals,
    index_jobs.current_index_usage, index_jobs.current_index_details, index_jobs.rarely_used_indexes,
    index_jobs.index_scripts, index_jobs.unused_indexes, index_jobs.index_history_as_of,
    usage_jobs.index_usage_deltas, usage_jobs.index_usage_trend, usage_jobs.index_last_read,
    usage_jobs.top_used_indexes, usage_jobs.largest_unused_indexes, usage_jobs.unused_index_space,
    usage_jobs.index_usage_by_database, usage_jobs.fleet_index_summary, usage_jobs.index_size_growth,
    usage_jobs.index_definition_changes, usage_jobs.approx_read_quantiles, usage_jobs.approx_distinct_definitions,
    usage_jobs.duplicate_indexes, usage_jobs.overlapping_indexes, usage_jobs.index_usage_clusters,
    file_jobs.file_space, file_jobs.file_autogrowth, file_jobs.file_snapshot, file_jobs.current_file_sizes,
    file_jobs.file_growth, file_jobs.low_free_space_files, file_jobs.file_capacity_forecast,
    file_jobs.database_space_history, file_jobs.volume_space_summary, file_jobs.autogrowth_setting_changes,
    file_jobs.autogrowth_events, file_jobs.database_capacity_forecast, file_jobs.file_path_mismatches,
    file_jobs.free_space_alerts, file_jobs.file_growth_learned_forecast,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "InPandas", "InArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_rows_or_pair_joins(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(catalog_jobs.select_databases(spark, data_dir("sf0.001")))
    assert "PushedFilters: [" in plan and "EqualTo(state,0)" in plan and "IsNull(source_database_id)" in plan
    plan = _plan(file_jobs.file_space(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "file_name" not in scan and "physical_name" not in scan


def test_type_selector_reaches_the_scan(spark):
    from dbpulse.operators.snapshot import index_snapshot
    from dbpulse.sources.captures import load_captures

    plan = _plan(index_snapshot(load_captures(spark, data_dir("sf0.001")), "HEAP,CLUSTERED"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "index_type" in line)
    assert "In(index_type" in scan


def test_catalog_tables_move_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(index_jobs.snapshot(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "object_id" in line]
    assert len(moved) == 6 and all("REPARTITION_BY_COL" in line for line in moved)


@pytest.mark.parametrize("job", [usage_jobs.fleet_index_summary, usage_jobs.index_usage_by_database, usage_jobs.unused_index_space, index_jobs.unused_indexes], ids=lambda j: j.__name__)
def test_history_that_is_read_often_is_built_once(spark, job):
    """The report reads the finished history, not the catalog tables it was built from."""
    files = job(spark, data_dir("sf0.001")).inputFiles()
    assert any("/index-history-" in file for file in files) and not any("index_column_list" in file for file in files)


def test_captures_are_folded_before_they_are_sorted(spark):
    """Sorting every capture with its scripts would need much memory or disk."""
    from dbpulse.operators.history import fold_index_history
    from dbpulse.plans.stored_schemas import INDEX_SNAPSHOT_SCHEMA

    plan = _plan(fold_index_history(spark.createDataFrame([(None,) * len(INDEX_SNAPSHOT_SCHEMA)], INDEX_SNAPSHOT_SCHEMA)))
    steps = [line for line in plan.splitlines() if "Aggregate(" in line or "Sort [" in line]
    assert "HashAggregate(" in steps[-1]


def test_index_rows_are_sorted_once(spark):
    """Tables are joined last, so that rows sorted by index serve that join too."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(index_jobs.snapshot(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    first = next(line for line in plan.splitlines() if "SortMergeJoin" in line)
    assert "object_id" in first and "index_id" not in first


def test_cleanup_candidates_are_built_once(spark):
    files = usage_jobs.index_cleanup_plan(spark, data_dir("sf0.001")).inputFiles()
    assert files and all("/cleanup-candidates-" in file for file in files)
