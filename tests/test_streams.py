"""Streaming jobs equal their batch forms after all arrivals, across a restart and repeats."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import data_dir
from dbpulse.operators import files, history, monitoring, usage
from dbpulse.operators.snapshot import index_snapshot
from dbpulse.plans.file_jobs import file_history_of
from dbpulse.schemas import CAPTURE_TABLES, FILE_TABLES, INDEX_TABLES
from dbpulse.sources.captures import load_captures
from dbpulse.sources.ingest import ingest_capture_exports
from dbpulse.streaming import jobs
from dbpulse.streaming.arrivals import run_stream
from rows import spark_rows


def stage(spark, source: str, target: str, tables, parts: int, upto: int | None = None) -> None:
    """Write each table as ``parts`` files in landing order (only the first ``upto`` of them)."""
    for table in tables:
        df = spark.read.schema(CAPTURE_TABLES[table]).parquet(f"{source}/{table}.parquet")
        bounds = df.select(F.unix_micros(F.col("landed_at").cast("timestamp")).alias("t")).approxQuantile(
            "t", [i / parts for i in range(1, parts)], 0.0
        )
        t = F.unix_micros(F.col("landed_at").cast("timestamp"))
        edges = [None, *bounds, None]
        for i in range(parts if upto is None else upto):
            cond = F.lit(True)
            if edges[i] is not None:
                cond = cond & (t > F.lit(edges[i]))
            if edges[i + 1] is not None:
                cond = cond & (t <= F.lit(edges[i + 1]))
            df.filter(cond).coalesce(1).write.mode("overwrite").parquet(f"{target}/{table}/arrival={i}")


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.001")


def test_index_history_stream_equals_batch(spark, source, tmp_path):
    arrivals, wh = str(tmp_path / "arrivals"), str(tmp_path / "wh")
    stage(spark, source, arrivals, INDEX_TABLES, 3, upto=2)
    jobs.stream_index_history(spark, arrivals, wh)
    stage(spark, source, arrivals, INDEX_TABLES, 3)
    got = jobs.stream_index_history(spark, arrivals, wh)
    want = history.fold_index_history(index_snapshot(load_captures(spark, source)))
    assert spark_rows(got) == spark_rows(want, got.columns)


def test_usage_delta_stream_equals_batch(spark, source, tmp_path):
    arrivals = str(tmp_path / "arrivals")
    stage(spark, source, arrivals, INDEX_TABLES, 3, upto=1)
    jobs.stream_index_usage_deltas(spark, arrivals, str(tmp_path / "wh"))
    stage(spark, source, arrivals, INDEX_TABLES, 3)
    got = jobs.stream_index_usage_deltas(spark, arrivals, str(tmp_path / "wh"))
    want = usage.index_usage_deltas(index_snapshot(load_captures(spark, source)))
    assert spark_rows(got) == spark_rows(want, got.columns)


def test_usage_delta_stream_logs_only_usage(spark, source, tmp_path):
    stage(spark, source, str(tmp_path / "arrivals"), INDEX_TABLES, 2, upto=1)
    jobs.stream_index_usage_deltas(spark, str(tmp_path / "arrivals"), str(tmp_path / "wh"))
    log = spark.read.parquet(str(tmp_path / "wh/index_snapshot_log/batch=0"))
    assert {"captured_at", "user_seeks"} < set(log.columns) and not {"create_statement", "index_size_mb", "index_key"} & set(log.columns)
    assert log.count() == log.select(*jobs.INDEX_ID, "captured_at").distinct().count() > 0


def test_file_streams_equal_batch(spark, source, tmp_path):
    arrivals = str(tmp_path / "arrivals")
    stage(spark, source, arrivals, FILE_TABLES, 3, upto=1)
    jobs.stream_file_history(spark, arrivals, str(tmp_path / "wh"))
    stage(spark, source, arrivals, FILE_TABLES, 3)
    got = jobs.stream_file_history(spark, arrivals, str(tmp_path / "wh"))
    want = file_history_of(load_captures(spark, source))
    assert spark_rows(got) == spark_rows(want, got.columns)
    alerts = jobs.stream_low_free_space_alerts(spark, arrivals, str(tmp_path / "wh2"), percent=50)
    want_alerts = files.free_space_alerts(want, 50)
    assert spark_rows(alerts) == spark_rows(want_alerts, alerts.columns)
    assert alerts.count() > 0


def test_alerts_of_a_stopped_batch_are_made_up_for(spark, source, tmp_path, monkeypatch):
    arrivals, wh = str(tmp_path / "arrivals"), str(tmp_path / "wh")
    for table in FILE_TABLES:
        spark.read.parquet(f"{source}/{table}.parquet").coalesce(1).write.parquet(f"{arrivals}/{table}/arrival=0")

    def stop(*_):
        raise RuntimeError("stopped before the alerts are written")

    monkeypatch.setattr(jobs.StreamWarehouse, "replace_part", stop)
    with pytest.raises(StreamingQueryException):
        jobs.stream_low_free_space_alerts(spark, arrivals, wh, percent=50)
    monkeypatch.undo()
    alerts = jobs.stream_low_free_space_alerts(spark, arrivals, wh, percent=50)
    want = files.free_space_alerts(file_history_of(load_captures(spark, source)), 50)
    assert spark_rows(alerts) == spark_rows(want, alerts.columns)
    assert alerts.count() > 0


def test_restart_stream_equals_batch(spark, source, tmp_path):
    arrivals = str(tmp_path / "arrivals")
    stage(spark, source, arrivals, ("instance_polls",), 4, upto=1)
    jobs.stream_restart_events(spark, arrivals, str(tmp_path / "wh"))
    stage(spark, source, arrivals, ("instance_polls",), 4)
    got = jobs.stream_restart_events(spark, arrivals, str(tmp_path / "wh"))
    want = monitoring.restart_events(load_captures(spark, source).instance_polls)
    assert spark_rows(got) == spark_rows(want, got.columns)


def test_validation_stream_equals_batch(spark, source, tmp_path):
    arrivals = str(tmp_path / "arrivals")
    stage(spark, source, arrivals, tuple(CAPTURE_TABLES), 2)
    got = jobs.stream_capture_validation(spark, arrivals, str(tmp_path / "wh"))
    want = ingest_capture_exports(spark, source, str(tmp_path / "landing"))
    assert spark_rows(got) == spark_rows(want, got.columns)


def test_index_history_stream_replay_changes_nothing(spark, source, tmp_path):

    arrivals, wh = str(tmp_path / "arrivals"), str(tmp_path / "wh")
    stage(spark, source, arrivals, INDEX_TABLES, 2, upto=1)
    jobs.stream_index_history(spark, arrivals, wh)
    stage(spark, source, arrivals, INDEX_TABLES, 2)
    first = spark_rows(jobs.stream_index_history(spark, arrivals, wh))
    # forget the last committed batch, as after a crash before the checkpoint commit
    commits = sorted(int(n) for n in os.listdir(f"{wh}/checkpoint/commits") if n.isdigit())
    os.remove(f"{wh}/checkpoint/commits/{commits[-1]}")
    crc = f"{wh}/checkpoint/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    again = jobs.stream_index_history(spark, arrivals, wh)
    assert spark_rows(again) == first


def test_an_export_in_many_files_is_one_batch(spark, source, tmp_path):
    polls = spark.read.parquet(f"{source}/instance_polls.parquet")
    polls.repartition(5).write.parquet(str(tmp_path / "arrivals/instance_polls/arrival=0"))
    jobs.stream_restart_events(spark, str(tmp_path / "arrivals"), str(tmp_path / "wh"))
    assert os.listdir(tmp_path / "wh/raw/instance_polls") == ["batch=0"]


def test_a_batch_reads_only_the_columns_it_uses(spark, source, tmp_path):
    arrivals, found = tmp_path / "arrivals", {}
    for table in ("index_list", "instance_polls"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(str(arrivals / table / "night 1 + [2]%20"))

    def on_batch(batch, batch_id):
        polls = batch["index_list"].select("server_id")
        found.update(rows={table: rows.count() for table, rows in batch.items()}, plan=polls._jdf.queryExecution().executedPlan().toString())

    run_stream(spark, str(arrivals), ("index_list", "instance_polls"), str(tmp_path / "checkpoint"), on_batch)
    assert found["rows"] == {table: spark.read.parquet(f"{source}/{table}.parquet").count() for table in found["rows"]}
    assert len(found["rows"]) == 2 and "ReadSchema: struct<server_id:string>" in found["plan"]
