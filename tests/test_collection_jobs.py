"""Collection jobs: stored history equals the SQL statement; merges, reruns and scoping keep it so."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from dbpulse.operators import files_sql, snapshot_sql
from dbpulse.plans import file_jobs, index_jobs, store
from dbpulse.schemas import INDEX_TABLES
from dbpulse.sources.captures import Captures, load_captures
from rows import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def sf_tiny():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def whole(spark, sf_tiny, tmp_path_factory):
    """The history of one undisturbed collection over everything."""
    history = index_jobs.collect_index_metrics(spark, sf_tiny, str(tmp_path_factory.mktemp("whole")))
    assert history.count() > 0
    return spark_rows(history)


def test_collect_and_rerun(spark, sf_small, duck_small, tmp_path):
    wh = str(tmp_path / "wh")
    first = index_jobs.collect_index_metrics(spark, sf_small, wh)
    assert_same_rows(first, duck_small, snapshot_sql.INDEX_HISTORY_SQL)
    logged = index_jobs.IndexWarehouse(spark, wh).snapshot_log().count()
    second = index_jobs.collect_index_metrics(spark, sf_small, wh)
    assert spark_rows(second) == spark_rows(first)
    assert store.latest_version(spark, f"{wh}/index_history")[0] == 2
    newest = store.committed_batches(spark, f"{wh}/index_snapshot_log")[-1]
    assert spark.read.schema("index_key string").parquet(newest).count() == 0
    assert index_jobs.IndexWarehouse(spark, wh).snapshot_log().count() == logged


@pytest.mark.parametrize("step", ["write_version", "write_batch"])
def test_a_stopped_collection_is_made_up_for(spark, sf_tiny, whole, tmp_path, monkeypatch, step):
    wh, write = str(tmp_path / "wh"), getattr(store, step)

    def stop(rows, root, *rest):
        if root.endswith(("index_history", "collected_polls")):
            raise KeyboardInterrupt
        return write(rows, root, *rest)

    monkeypatch.setattr(store, step, stop)
    with pytest.raises(KeyboardInterrupt):
        index_jobs.collect_index_metrics(spark, sf_tiny, wh)
    monkeypatch.undo()
    assert spark_rows(index_jobs.collect_index_metrics(spark, sf_tiny, wh)) == whole


def test_late_tables_complete_their_polls(spark, sf_tiny, whole, tmp_path):
    wh = index_jobs.IndexWarehouse(spark, str(tmp_path / "wh"))
    cat = load_captures(spark, sf_tiny)
    landings = sorted(row.landed_at for row in cat.raw("index_list").select("landed_at").distinct().collect())
    middle = landings[len(landings) // 2]
    late = {table: cat.raw(table).where(F.col("landed_at") > F.lit(str(middle)).cast("timestamp_ntz")) for table in INDEX_TABLES}
    wh.merge(Captures(spark, frames=late))
    early = {table: cat.raw(table).where(F.col("landed_at") <= F.lit(str(middle)).cast("timestamp_ntz")) for table in INDEX_TABLES}
    assert spark_rows(wh.merge(Captures(spark, frames=early))) == whole


def test_exports_may_share_out_the_rows_of_a_poll(spark, sf_tiny, whole, tmp_path):
    wh = index_jobs.IndexWarehouse(spark, str(tmp_path / "wh"))
    cat = load_captures(spark, sf_tiny)
    half = {table: cat.raw(table).where(F.xxhash64(*cat.raw(table).columns) % 2 == 0) for table in INDEX_TABLES}
    wh.merge(Captures(spark, frames=half))
    assert spark_rows(wh.merge(cat)) == whole


def test_narrow_collections_do_not_block_wide_ones(spark, sf_tiny, whole, tmp_path):
    wh = str(tmp_path / "wh")
    narrow = index_jobs.collect_index_metrics(spark, sf_tiny, wh, selector="CLUSTERED")
    assert {row.index_type for row in narrow.collect()} == {"CLUSTERED"}
    assert spark_rows(index_jobs.collect_index_metrics(spark, sf_tiny, wh)) == whole
    assert spark_rows(index_jobs.collect_index_metrics(spark, sf_tiny, wh, selector="CLUSTERED")) == whole


def test_an_index_key_occurs_once_per_capture(spark, sf_small):
    rows = index_jobs.snapshot(spark, sf_small)
    assert rows.groupBy("index_key", "captured_at").count().where("count > 1").count() == 0


def test_merge_equals_collection(spark, sf_small, duck_small, tmp_path):
    merged = index_jobs.merge_index_history(spark, sf_small, warehouse=str(tmp_path / "wh"))
    assert_same_rows(merged, duck_small, snapshot_sql.INDEX_HISTORY_SQL)


def test_one_database_then_all(spark, sf_small, duck_small, tmp_path):
    wh = str(tmp_path / "wh")
    one = index_jobs.collect_index_metrics_one_database(spark, sf_small, "Sales", wh)
    assert_same_rows(one, duck_small, snapshot_sql.INDEX_HISTORY_ONE_DATABASE_SQL)
    everything = index_jobs.collect_index_metrics(spark, sf_small, wh)
    assert_same_rows(everything, duck_small, snapshot_sql.INDEX_HISTORY_SQL)


def test_captures_of_an_index_stay_together_in_the_log(spark, sf_tiny, tmp_path):
    """One file holds an index's captures of a week, and single days can still be read."""
    wh = index_jobs.IndexWarehouse(spark, str(tmp_path))
    wh.merge(load_captures(spark, sf_tiny))
    log, week = wh.snapshot_log(), F.trunc(F.to_date("captured_at"), "week").alias("week")
    found = log.select("index_key", week, F.input_file_name().alias("file")).groupBy("index_key", "week").agg(
        F.count(F.lit(1)).alias("captures"), F.count_distinct("file").alias("files")
    )
    assert found.agg(F.max("captures") > 1, F.max("files")).first() == (True, 1)
    days = [row.day for row in log.select(F.to_date("captured_at").alias("day")).distinct().orderBy("day").limit(3).collect()][1:]
    assert spark_rows(wh.snapshot_log(days)) == spark_rows(log.where(F.to_date("captured_at").isin(days)))


def test_unknown_database_gives_no_rows(spark, sf_small, tmp_path):
    none = index_jobs.collect_index_metrics_one_database(spark, sf_small, "no such database", str(tmp_path / "wh"))
    assert none.count() == 0


def test_file_collection_rerun_adds_nothing(spark, sf_small, duck_small, tmp_path):
    wh = str(tmp_path / "wh")
    file_jobs.collect_file_metrics(spark, sf_small, wh)
    again = file_jobs.collect_file_metrics(spark, sf_small, wh)
    assert_same_rows(again, duck_small, files_sql.FILE_HISTORY_SQL)


def test_reports_read_stored_history(spark, sf_small, duck_small, tmp_path):
    from dbpulse.operators import reports_sql

    wh = str(tmp_path / "wh")
    index_jobs.collect_index_metrics(spark, sf_small, wh)
    got = index_jobs.rarely_used_indexes(spark, sf_small, warehouse=wh)
    assert "FileScan parquet" in got._jdf.queryExecution().executedPlan().toString()
    assert assert_same_rows(got, duck_small, reports_sql.RARELY_USED_INDEXES_SQL) > 0
