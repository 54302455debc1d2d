"""File space queries against plain SQL over the raw tables."""

from __future__ import annotations

import pytest

from dbpulse.operators import files_sql
from dbpulse.plans import file_jobs
from rows import assert_same_rows

CASES = [
    (file_jobs.file_space, files_sql.FILE_SPACE_SQL),
    (file_jobs.file_autogrowth, files_sql.FILE_AUTOGROWTH_SQL),
    (file_jobs.file_snapshot, files_sql.FILE_HISTORY_SQL),
    (file_jobs.collect_file_metrics, files_sql.FILE_HISTORY_SQL),
    (file_jobs.collect_file_metrics_one_database, files_sql.FILE_HISTORY_MASTER_SQL),
    (file_jobs.append_file_history, files_sql.FILE_HISTORY_SQL),
    (file_jobs.current_file_sizes, files_sql.CURRENT_FILE_SIZES_SQL),
    (file_jobs.file_growth, files_sql.FILE_GROWTH_SQL),
    (file_jobs.low_free_space_files, files_sql.LOW_FREE_SPACE_FILES_SQL),
    (file_jobs.file_capacity_forecast, files_sql.FILE_CAPACITY_FORECAST_SQL),
    (file_jobs.database_space_history, files_sql.DATABASE_SPACE_HISTORY_SQL),
    (file_jobs.database_capacity_forecast, files_sql.DATABASE_CAPACITY_FORECAST_SQL),
    (file_jobs.volume_space_summary, files_sql.VOLUME_SPACE_SUMMARY_SQL),
    (file_jobs.autogrowth_setting_changes, files_sql.AUTOGROWTH_SETTING_CHANGES_SQL),
    (file_jobs.autogrowth_events, files_sql.AUTOGROWTH_EVENTS_SQL),
    (file_jobs.file_path_mismatches, files_sql.FILE_PATH_MISMATCHES_SQL),
    (file_jobs.free_space_alerts, files_sql.LOW_FREE_SPACE_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf_small, duck_small, job, sql):
    n = assert_same_rows(job(spark, sf_small), duck_small, sql)
    # the small export has no autogrowth setting change; see the hand-built case below
    assert n > 0 or job is file_jobs.autogrowth_setting_changes


def test_autogrowth_changes_hand_built(spark):
    import datetime as dt

    from dbpulse.operators import files
    from dbpulse.schemas import FILE_HISTORY_SCHEMA

    def row(day, label, file_id=1):
        return (
            "srv", 5, "db", file_id, "f", "ROWS", "/data/f.mdf", "ONLINE", False,
            None, None, None, None, None, label, dt.datetime(2026, 10, day),
        )

    history = spark.createDataFrame(
        [
            row(1, "By 64 MB - Unrestricted"),
            row(2, "By 64 MB - Unrestricted"),
            row(3, "By 10% - Unrestricted"),
            row(4, "By 64 MB - Unrestricted"),
            row(5, None),
            row(6, None),
            row(1, "By 1 MB -DISABLED", file_id=2),
        ],
        FILE_HISTORY_SCHEMA,
    )
    got = {
        (r.file_id, r.captured_at.day, r.old_auto_growth, r.new_auto_growth)
        for r in files.autogrowth_setting_changes(history).collect()
    }
    assert got == {
        (1, 3, "By 64 MB - Unrestricted", "By 10% - Unrestricted"),
        (1, 4, "By 10% - Unrestricted", "By 64 MB - Unrestricted"),
        (1, 5, "By 64 MB - Unrestricted", None),
    }


def test_forecast_flat_and_linear_series(spark):
    import datetime as dt
    from decimal import Decimal

    from dbpulse.operators import files
    from dbpulse.schemas import FILE_HISTORY_SCHEMA

    def rows(file_id, used):
        return [
            ("srv", 5, "db", file_id, "f", "ROWS", "/d/f", "ONLINE", False, Decimal("500.00"), Decimal(str(u)),
             None, Decimal("500.00") - Decimal(str(u)), None, "By 64 MB - Unrestricted",
             dt.datetime(2026, 11, 1, 2, 0, 0, 123456) + dt.timedelta(days=i))
            for i, u in enumerate(used)
        ]

    # made-up series: a flat file, a file growing 2 MB a day, and a file seen once
    data = rows(1, [100.10] * 10) + rows(2, [100.00 + 2 * i for i in range(10)]) + rows(3, [42.00])
    history = spark.createDataFrame(data, FILE_HISTORY_SCHEMA)
    as_of = dt.datetime(2026, 11, 10, 3, 0)
    got = {r.file_id: r for r in files.file_capacity_forecast(history, as_of).collect()}
    assert got[1].slope_mb_per_day == 0.0 and got[1].days_to_full is None
    assert abs(got[2].slope_mb_per_day - 2.0) < 1e-9
    assert abs(got[2].days_to_full - float(got[2].latest_free_mb) / 2.0) < 1e-6
    assert got[3].points == 1 and got[3].slope_mb_per_day is None and got[3].days_to_full is None
