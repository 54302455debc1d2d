"""Landing capture exports: counts, kept rows, quarantine and reruns."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir, duck_over
from dbpulse.plans import store
from dbpulse.schemas import CAPTURE_TABLES
from dbpulse.sources.ingest import SchemaMismatch, check_schema, ingest_capture_exports
from dbpulse.sources.ingest_sql import INGEST_CAPTURE_EXPORTS_SQL
from rows import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_match_sql(spark, scale, tmp_path):
    folder = data_dir(scale)
    landing = str(tmp_path / "landing")
    result = ingest_capture_exports(spark, folder, landing)
    assert_same_rows(result, duck_over(folder), INGEST_CAPTURE_EXPORTS_SQL)
    for r in result.collect():
        assert r.rows_read == r.rows_kept + r.rows_repeated + r.rows_quarantined
        kept = store.read_batches(spark, f"{landing}/{r.table_name}/kept", CAPTURE_TABLES[r.table_name])
        assert kept.count() == r.rows_kept


def test_rerun_writes_nothing_new(spark, tmp_path):
    folder = data_dir("sf0.001")
    landing = str(tmp_path / "landing")
    tables = ("instance_polls", "index_list")
    ingest_capture_exports(spark, folder, landing, tables)
    before = {t: store.committed_batches(spark, f"{landing}/{t}/kept") for t in tables}
    ingest_capture_exports(spark, folder, landing, tables)
    after = {t: store.committed_batches(spark, f"{landing}/{t}/kept") for t in tables}
    assert before == after


def test_schema_mismatch_rejected(spark, tmp_path):
    path = str(tmp_path / "instance_polls.parquet")
    # a made-up export with a wrong column type
    spark.createDataFrame([("s1", "2026-10-01", "2026-10-01", "2026-09-01")],
                          "server_id string, captured_at string, landed_at string, started_at string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        check_schema(spark, path, "instance_polls")
    assert os.path.exists(path)


def test_quarantine_hand_built(spark, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    d = dt.datetime
    # made-up polls: two copies, a conflicting pair for one key, and a null promised value
    rows = [
        ("s1", d(2026, 10, 1, 2), d(2026, 10, 1, 3), d(2026, 9, 1)),
        ("s1", d(2026, 10, 1, 2), d(2026, 10, 1, 3), d(2026, 9, 1)),
        ("s1", d(2026, 10, 2, 2), d(2026, 10, 2, 3), d(2026, 9, 1)),
        ("s1", d(2026, 10, 2, 2), d(2026, 10, 2, 3), d(2026, 10, 2)),
        ("s2", d(2026, 10, 1, 2), d(2026, 10, 1, 3), None),
        ("s2", d(2026, 10, 3, 2), d(2026, 10, 3, 3), d(2026, 9, 5)),
    ]
    source = str(tmp_path / "exports")
    spark.createDataFrame(rows, CAPTURE_TABLES["instance_polls"]).coalesce(1).write.parquet(
        f"{source}/instance_polls.parquet"
    )
    landing = str(tmp_path / "landing")
    (r,) = ingest_capture_exports(spark, source, landing, ("instance_polls",)).collect()
    assert (r.rows_read, r.rows_kept, r.rows_repeated, r.rows_quarantined) == (6, 2, 1, 3)
    quarantine = store.read_batches(
        spark, f"{landing}/instance_polls/quarantine",
        spark.read.parquet(f"{landing}/instance_polls/quarantine/batch=1").drop("capture_date").schema,
    )
    reasons = sorted(x.reason for x in quarantine.select("reason").collect())
    assert reasons == ["conflicting rows for one key", "conflicting rows for one key", "null started_at"]
    kept = store.read_batches(spark, f"{landing}/instance_polls/kept", CAPTURE_TABLES["instance_polls"])
    assert sorted(kept.select(F.col("server_id")).toPandas()["server_id"]) == ["s1", "s2"]


def test_a_later_export_that_contradicts_a_landed_row_is_quarantined(spark, tmp_path):
    import datetime as dt

    d, landing = dt.datetime, str(tmp_path / "landing")
    # made-up polls: the second export gives another start time for the same poll
    for name, started, want in (("first", d(2026, 9, 1), (1, 0)), ("second", d(2026, 9, 2), (0, 1)), ("first", d(2026, 9, 1), (1, 0))):
        rows = [("s1", d(2026, 10, 1, 2), d(2026, 10, 1, 3), started)]
        spark.createDataFrame(rows, CAPTURE_TABLES["instance_polls"]).write.mode("overwrite").parquet(f"{tmp_path}/{name}/instance_polls.parquet")
        (r,) = ingest_capture_exports(spark, f"{tmp_path}/{name}", landing, ("instance_polls",)).collect()
        assert (r.rows_kept, r.rows_quarantined) == want
    assert len(store.committed_batches(spark, f"{landing}/instance_polls/quarantine")) == 1
