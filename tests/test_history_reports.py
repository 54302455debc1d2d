"""History reports and usage analyses against plain SQL over the raw tables."""

from __future__ import annotations

import pytest

from dbpulse.operators import reports_sql
from dbpulse.plans import index_jobs, usage_jobs
from rows import assert_same_rows

CASES = [
    (index_jobs.index_totals, reports_sql.INDEX_TOTALS_SQL),
    (index_jobs.current_index_usage, reports_sql.CURRENT_INDEX_USAGE_SQL),
    (index_jobs.current_index_details, reports_sql.CURRENT_INDEX_DETAILS_SQL),
    (index_jobs.rarely_used_indexes, reports_sql.RARELY_USED_INDEXES_SQL),
    (index_jobs.index_scripts, reports_sql.INDEX_SCRIPTS_SQL),
    (index_jobs.unused_indexes, reports_sql.UNUSED_INDEXES_SQL),
    (usage_jobs.largest_unused_indexes, reports_sql.LARGEST_UNUSED_INDEXES_SQL),
    (usage_jobs.unused_index_space, reports_sql.UNUSED_INDEX_SPACE_SQL),
    (usage_jobs.index_usage_by_database, reports_sql.INDEX_USAGE_BY_DATABASE_SQL),
    (usage_jobs.fleet_index_summary, reports_sql.FLEET_INDEX_SUMMARY_SQL),
    (usage_jobs.index_usage_deltas, reports_sql.INDEX_USAGE_DELTAS_SQL),
    (usage_jobs.index_usage_trend, reports_sql.INDEX_USAGE_TREND_SQL),
    (usage_jobs.index_last_read, reports_sql.INDEX_LAST_READ_SQL),
    (usage_jobs.top_used_indexes, reports_sql.TOP_USED_INDEXES_SQL),
    (usage_jobs.index_size_growth, reports_sql.INDEX_SIZE_GROWTH_SQL),
    (usage_jobs.index_definition_changes, reports_sql.INDEX_DEFINITION_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf_small, duck_small, job, sql):
    n = assert_same_rows(job(spark, sf_small), duck_small, sql)
    assert n > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_odd_rows_match_sql(spark, job, sql):
    from conftest import data_dir, duck_over

    folder = data_dir("odd")
    assert_same_rows(job(spark, folder), duck_over(folder), sql)
