"""Table activity, restore audits, the thinned usage log and withdrawn polls."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck_over
from dbpulse.operators import activity, activity_sql, restores
from dbpulse.plans import file_jobs, index_jobs, retention_jobs, store, usage_jobs
from dbpulse.plans.warehouse import FileWarehouse, IndexWarehouse
from dbpulse.schemas import CAPTURE_TABLES
from dbpulse.sources.captures import Captures, load_captures
from rows import assert_same_rows, spark_rows

CASES = [
    (usage_jobs.daily_table_activity, activity_sql.DAILY_TABLE_ACTIVITY_SQL),
    (usage_jobs.restored_index_audit, activity_sql.RESTORED_INDEX_AUDIT_SQL),
    (retention_jobs.compact_usage_log, activity_sql.USAGE_LOG_SQL),
    (retention_jobs.withdraw_captures, activity_sql.WITHDRAWN_CAPTURES_SQL),
]
HUB = "SQLHUB-000\\SHARED"
MARCH = dt.datetime(2027, 3, 1)  # a Monday
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
USAGE = "server_id string, database_id int, object_id int, index_id int, captured_at timestamp_ntz, started_at timestamp_ntz, "


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_odd_rows_match_sql(spark, job, sql):
    assert assert_same_rows(job(spark, data_dir("odd")), duck_over(data_dir("odd")), sql) > 0


def test_activity_is_shared_out_by_time(spark):
    """18 hours from the start to noon, a missed night, a span that ends at midnight, and a start at the capture itself."""
    noon = MARCH + 12 * HOUR
    captures = [(noon, MARCH - 6 * HOUR, 180, 18), (noon + 2 * DAY, MARCH - 6 * HOUR, 228, 18), (MARCH + 3 * DAY, MARCH - 6 * HOUR, 240, 30), (MARCH + 4 * DAY, MARCH + 4 * DAY, 7, 7)]
    rows = [("s", 5, 1, index, at, start, reads, 0, 0, updates, f"db{at.day}", "dbo", "t") for index in (1, 2) for at, start, reads, updates in captures]
    snapshot = spark.createDataFrame(rows, USAGE + "user_seeks bigint, user_scans bigint, user_lookups bigint, user_updates bigint, database_name string, schema_name string, table_name string")
    found = {r.activity_date: (r.database_name, r.reads, r.writes) for r in activity.daily_table_activity(snapshot).collect()}
    # Both indexes' reads count, and the writes of the clustered index alone.
    assert found == {
        dt.date(2027, 2, 28): ("db5", pytest.approx(120), pytest.approx(6)),
        dt.date(2027, 3, 1): ("db5", pytest.approx(240 + 24), pytest.approx(12)),
        dt.date(2027, 3, 2): ("db5", pytest.approx(48), 0),
        dt.date(2027, 3, 3): ("db5", pytest.approx(24 + 24), pytest.approx(12)),
        dt.date(2027, 3, 5): ("db5", 14, 7),
    }


def test_restore_outcomes(spark):
    """A restore on day 2 loses one index, changes one, brings one and keeps one; day 4 undoes the change."""
    scripts = {
        0: {"kept": "k", "changed": "old", "lost": None},
        1: {"kept": "k", "changed": "old", "lost": None},
        2: {"kept": "k", "changed": "new", "new": "n"},
        3: {"kept": "k", "changed": "new", "new": "n"},
        4: {"kept": "k", "changed": "old", "new": "n", "lost": None},
    }
    rows = [("s", 5, "db", "dbo", "t", name, 10 + day, 2, MARCH + DAY * day, MARCH + DAY * (1.5 if day > 1 else 0), script) for day, known in scripts.items() for name, script in known.items()]
    # A second table of the same name at one capture: the smaller object id counts.
    rows.append(("s", 5, "db", "dbo", "t", "kept", 99, 2, MARCH + DAY * 2, MARCH + DAY * 1.5, "other"))
    snapshot = spark.createDataFrame(rows, "server_id string, database_id int, database_name string, schema_name string, table_name string, index_name string, object_id int, index_id int, captured_at timestamp_ntz, generation_at timestamp_ntz, create_statement string")
    found = {r.index_name: (r.captured_at, r.outcome, r.old_statement, r.new_statement, r.back_at) for r in restores.restored_index_audit(snapshot).collect()}
    at, back = MARCH + DAY * 2, MARCH + DAY * 4
    assert found == {
        "kept": (at, "kept", "k", "k", None), "changed": (at, "changed", "old", "new", back),
        "lost": (at, "lost", None, None, back), "new": (at, "new", None, "n", None),
    }


def test_thinning_keeps_every_read(spark):
    """Nightly rows over 12 weeks with a restart and a reset; thinning nightly, once or twice gives the same."""
    rows, reads = [], 0
    for night in range(84):
        reads = 3 if night in (20, 45) else reads + night % 5
        rows.append(("s", 5, 1, 2, MARCH + DAY * night, MARCH + DAY * 20 if night >= 20 else MARCH - DAY, reads, 2 * reads))
    log = spark.createDataFrame(rows, USAGE + "reads bigint, updates bigint")

    def thinned(table, night):
        return activity.thin_usage_log(table, spark.createDataFrame([("s", MARCH + DAY * night)], "server_id string, latest timestamp_ntz"))

    once = thinned(log, 83).collect()
    nights = [(r.captured_at - MARCH).days for r in once]
    assert nights == sorted({0, 6, 13, 19, 20, 27, 34, 41, 44, 45, 48, 53} | set(range(54, 84)))
    total = sum(now[6] if before is None or now[5] != before[5] or now[6] < before[6] else now[6] - before[6] for before, now in zip([None, *rows], rows))
    assert (sum(r.read_delta for r in once), sum(r.update_delta for r in once)) == (total, 2 * total)
    kept = log.where("false")
    for night in range(5, 84, 13):
        new = log.where((F.col("captured_at") > F.lit(MARCH + DAY * (night - 13)).cast("timestamp_ntz")) & (F.col("captured_at") <= F.lit(MARCH + DAY * night).cast("timestamp_ntz")))
        kept = spark.createDataFrame(thinned(kept.select(*log.columns).unionByName(new), night).collect(), thinned(log, 83).schema)
    assert thinned(kept.select(*log.columns), 83).collect() == once


def test_usage_log_grows_with_its_polls(spark, tmp_path):
    """A log thinned after half of the polls and again after all equals one thinned at the end, also after a withdrawal."""
    cat, middle = load_captures(spark, data_dir("sf0.001")), F.lit("2026-11-10").cast("timestamp_ntz")
    index, whole = IndexWarehouse(spark, str(tmp_path / "halves")), IndexWarehouse(spark, str(tmp_path / "whole"))
    index.merge(load_captures(spark, data_dir("sf0.001"), before=middle))
    index.compact_usage()
    index.merge(cat)
    whole.merge(cat)
    assert spark_rows(index.compact_usage()) == spark_rows(whole.compact_usage())
    server = cat.instance_polls.first().server_id
    for warehouse in (index, whole):
        warehouse.withdraw([(server, dt.datetime(2026, 10, 10), dt.datetime(2026, 11, 20))])
    fresh = activity.thin_usage_log(activity.usage_log(whole.snapshot_log()), whole.captures().instance_polls.groupBy("server_id").agg(F.max("captured_at").alias("latest")))
    assert spark_rows(index.compact_usage()) == spark_rows(fresh)


def test_withdrawn_polls_never_counted(spark, tmp_path, monkeypatch):
    """Withdrawn in two parts with a stop in between, and exported again: as if those polls had never been."""
    source, root = data_dir("sf0.001"), str(tmp_path / "wh")
    server, since, halfway, before = HUB, dt.datetime(2026, 11, 15), dt.datetime(2026, 11, 22), dt.datetime(2026, 12, 1)
    cat = load_captures(spark, source)
    gone = (F.col("server_id") == server) & F.col("captured_at").between(F.lit(since).cast("timestamp_ntz"), F.lit(before - dt.timedelta(microseconds=1)).cast("timestamp_ntz"))
    others = Captures(spark, frames={table: cat.raw(table).where(~gone) for table in CAPTURE_TABLES})
    assert cat.instance_polls.where(gone).count() > 1
    expected = spark_rows(IndexWarehouse(spark, str(tmp_path / "others")).merge(others))
    expected_files = spark_rows(file_jobs.file_history_of(others))

    assert retention_jobs.withdraw_captures(spark, source, [(server, since, halfway)], root).count() > 0
    index, write = IndexWarehouse(spark, root), store.write_version

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(store, "write_version", stop)
    with pytest.raises(KeyboardInterrupt):
        index.withdraw([(server, halfway, before)])
    monkeypatch.setattr(store, "write_version", write)
    # The next nightly run works the withdrawal in, and the polls that it exports again stay out.
    assert spark_rows(index_jobs.collect_index_metrics(spark, source, root)) == expected
    assert spark_rows(index.withdraw([(server, since, before)])) == expected
    assert spark_rows(FileWarehouse(spark, root).collect(cat)) == expected_files
