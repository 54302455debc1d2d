"""Catalog-level and monitoring queries against plain SQL over the raw tables."""

from __future__ import annotations

import pytest

from dbpulse.operators import catalog_sql, monitoring_sql
from dbpulse.plans import catalog_jobs
from rows import assert_same_rows

CASES = [
    (catalog_jobs.select_databases, catalog_sql.SELECT_DATABASES_SQL),
    (catalog_jobs.index_row_counts, catalog_sql.INDEX_ROW_COUNTS_SQL),
    (catalog_jobs.index_sizes, catalog_sql.INDEX_SIZES_SQL),
    (catalog_jobs.index_usage, catalog_sql.INDEX_USAGE_SQL),
    (catalog_jobs.database_generations, catalog_sql.DATABASE_GENERATIONS_SQL),
    (catalog_jobs.index_column_lists, catalog_sql.INDEX_COLUMN_LISTS_SQL),
    (catalog_jobs.index_options, catalog_sql.INDEX_OPTIONS_SQL),
    (catalog_jobs.index_create_scripts, catalog_sql.INDEX_CREATE_SCRIPTS_SQL),
    (catalog_jobs.index_drop_scripts, catalog_sql.INDEX_DROP_SCRIPTS_SQL),
    (catalog_jobs.server_epochs, monitoring_sql.SERVER_EPOCHS_SQL),
    (catalog_jobs.database_restores, monitoring_sql.DATABASE_RESTORES_SQL),
    (catalog_jobs.database_inventory, monitoring_sql.DATABASE_INVENTORY_SQL),
    (catalog_jobs.capture_completeness, monitoring_sql.CAPTURE_COMPLETENESS_SQL),
    (catalog_jobs.capture_gaps, monitoring_sql.CAPTURE_GAPS_SQL),
    (catalog_jobs.late_captures, monitoring_sql.LATE_CAPTURES_SQL),
    (catalog_jobs.catalog_orphans, monitoring_sql.CATALOG_ORPHANS_SQL),
    (catalog_jobs.disabled_and_hypothetical_indexes, monitoring_sql.DISABLED_AND_HYPOTHETICAL_INDEXES_SQL),
    (catalog_jobs.heap_tables, monitoring_sql.HEAP_TABLES_SQL),
    (catalog_jobs.counter_resets, monitoring_sql.COUNTER_RESETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf_small, duck_small, job, sql):
    assert_same_rows(job(spark, sf_small), duck_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_odd_rows_match_sql(spark, job, sql):
    from conftest import data_dir, duck_over

    folder = data_dir("odd")
    assert_same_rows(job(spark, folder), duck_over(folder), sql)


def test_restart_events_match_sql(spark, sf_small, duck_small):
    from dbpulse.operators.monitoring import restart_events
    from dbpulse.sources.captures import load_captures

    got = restart_events(load_captures(spark, sf_small).instance_polls)
    assert assert_same_rows(got, duck_small, monitoring_sql.RESTART_EVENTS_SQL) > 0
