"""Results do not depend on the session's time zone, and shared folders are asked for on clusters."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from dbpulse.functions.times import micros_between
from dbpulse.plans import catalog_jobs, file_jobs
from dbpulse.session import checkpoint_root
from pyspark.sql import functions as F
from rows import spark_rows

# New York sets its clocks back on this day.
AS_OF = dt.datetime(2026, 11, 10, 12)


@pytest.fixture
def in_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")

    def run(zone, job):
        spark.conf.set("spark.sql.session.timeZone", zone)
        return spark_rows(job())

    yield run
    spark.conf.set("spark.sql.session.timeZone", before)


def test_reports_are_equal_in_all_time_zones(spark, sf_small, in_zone):
    jobs = [
        lambda: file_jobs.file_capacity_forecast(spark, sf_small, as_of=AS_OF),
        lambda: catalog_jobs.late_captures(spark, sf_small),
    ]
    for job in jobs:
        rows = in_zone("UTC", job)
        assert rows and rows == in_zone("America/New_York", job)


def test_time_between_spans_a_clock_change(spark, in_zone):
    times = "TIMESTAMP_NTZ'2026-11-01 00:00:00' AS a", "TIMESTAMP_NTZ'2026-11-02 00:00:00.000001' AS b"
    rows = in_zone("America/New_York", lambda: spark.range(1).selectExpr(*times).select(micros_between(F.col("a"), F.col("b")).alias("m")))
    assert "86400000001" in str(rows)


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
