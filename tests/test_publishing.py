"""Publishing reports from stored histories, in one run, night by night and after a stop."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from dbpulse.plans import file_jobs, index_jobs, publish_jobs, store, usage_jobs
from dbpulse.plans.warehouse import IndexWarehouse
from dbpulse.schemas import CAPTURE_TABLES
from rows import spark_rows

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (index_jobs, ("index_totals", "current_index_usage", "current_index_details", "rarely_used_indexes", "index_scripts", "unused_indexes")),
        (usage_jobs, ("index_usage_trend", "index_definition_changes")),
        (file_jobs, ("current_file_sizes", "file_growth", "low_free_space_files", "file_capacity_forecast")),
    )
    for name in names
}


@pytest.fixture(scope="module")
def nights(spark, tmp_path_factory) -> tuple[str, str]:
    """Exports of the first weeks, and of all captures."""
    first = str(tmp_path_factory.mktemp("first"))
    for table in CAPTURE_TABLES:
        rows = spark.read.schema(CAPTURE_TABLES[table]).parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
        rows.where(F.col("landed_at") < F.lit("2026-11-28").cast("timestamp_ntz")).write.parquet(f"{first}/{table}.parquet")
    return first, data_dir("sf0.001")


def test_stopped_and_nightly_runs_publish_the_same_tables(spark, nights, tmp_path, monkeypatch):
    root, write = str(tmp_path), store.write_version
    publish_jobs.publish_fleet_reports(spark, nights[0], root)
    before = spark_rows(publish_jobs.published_report(spark, root, "index_totals"))

    def stop(rows, folder, *rest, **named):
        if folder.endswith("file_growth"):
            raise KeyboardInterrupt
        return write(rows, folder, *rest, **named)

    monkeypatch.setattr(store, "write_version", stop)
    with pytest.raises(KeyboardInterrupt):
        publish_jobs.publish_fleet_reports(spark, nights[1], root)
    monkeypatch.undo()
    assert spark_rows(publish_jobs.published_report(spark, root, "index_totals")) == before

    summary = publish_jobs.publish_fleet_reports(spark, nights[1], root).collect()
    for name, job in JOBS.items():
        published = publish_jobs.published_report(spark, root, name)
        assert spark_rows(published) == spark_rows(job(spark, nights[1])), name
        assert sum(row.rows for row in summary if row.report == name) == published.count()


def test_a_night_reads_only_what_it_touches(spark, nights, tmp_path):
    warehouse = IndexWarehouse(spark, str(tmp_path))
    warehouse.merge(index_jobs.load_captures(spark, nights[0]))
    plan = warehouse.snapshot_log([dt.date(2026, 10, 5)])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(capture_date" in plan and "2026-10-05" in plan
    opened = []
    read = store.read_batches
    try:
        store.read_batches = lambda spark, root, *rest, **named: opened.append((root, named.get("numbers"))) or read(spark, root, *rest, **named)
        new = index_jobs.load_captures(spark, nights[1], since=dt.datetime(2026, 11, 29))
        warehouse.merge(new)
    finally:
        store.read_batches = read
    assert {tuple(numbers) for root, numbers in opened if "/raw/" in root} == {(2,)}
