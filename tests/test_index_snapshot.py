"""The index snapshot and its history fold against plain SQL over the raw tables."""

from __future__ import annotations

from dbpulse.operators import history as hist
from dbpulse.operators.snapshot import index_snapshot
from dbpulse.operators.snapshot_sql import INDEX_HISTORY_AS_OF_SQL, INDEX_HISTORY_SQL, INDEX_SNAPSHOT_SQL
from dbpulse.plans import index_jobs
from dbpulse.schemas import INDEX_HISTORY_COLUMNS, INDEX_SNAPSHOT_COLUMNS
from dbpulse.sources.captures import load_captures
from rows import assert_same_rows


def test_snapshot_matches_sql(spark, sf_small, duck_small):
    snap = index_snapshot(load_captures(spark, sf_small))
    assert tuple(snap.columns) == INDEX_SNAPSHOT_COLUMNS
    n = assert_same_rows(snap, duck_small, INDEX_SNAPSHOT_SQL)
    assert n > 1000


def test_history_matches_sql(spark, sf_small, duck_small):
    history = hist.fold_index_history(index_snapshot(load_captures(spark, sf_small)))
    assert tuple(history.columns) == INDEX_HISTORY_COLUMNS
    assert_same_rows(history, duck_small, INDEX_HISTORY_SQL)


def test_history_as_of_matches_sql(spark, sf_small, duck_small):
    n = assert_same_rows(index_jobs.index_history_as_of(spark, sf_small), duck_small, INDEX_HISTORY_AS_OF_SQL)
    assert n > 0
