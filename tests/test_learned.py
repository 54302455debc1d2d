"""Usage profiles against a direct computation, and the file forecast on series with a known answer."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest

from dbpulse.operators import forecast, usage
from dbpulse.operators.snapshot import index_snapshot
from dbpulse.schemas import FILE_HISTORY_SCHEMA
from dbpulse.sources.captures import load_captures


def test_profiles_match_direct_rules(spark, sf_small):
    deltas = usage.index_usage_deltas(index_snapshot(load_captures(spark, sf_small)))
    got = {(r.server_id, r.database_id, r.object_id, r.index_id): r.profile
           for r in usage.index_usage_profiles(deltas).collect()}
    per_index = defaultdict(list)
    for r in deltas.collect():
        per_index[(r.server_id, r.database_id, r.object_id, r.index_id)].append((r.read_delta, r.update_delta))
    want = {}
    for key, rows in per_index.items():
        reads = [x for x, _ in rows]
        total_r, total_u = sum(reads), sum(u for _, u in rows)
        mean = total_r / len(reads)
        sd = math.sqrt(sum((x - mean) ** 2 for x in reads) / len(reads))
        active = sum(1 for x in reads if x > 0) / len(reads)
        if total_r + total_u == 0:
            want[key] = "idle"
        elif total_r > 0 and (active < 0.25 or (mean > 0 and sd / mean > 3.0)):
            want[key] = "bursty"
        elif total_r / (total_r + total_u) >= 0.5:
            want[key] = "read_heavy"
        else:
            want[key] = "write_heavy"
    assert got == want
    assert len(set(got.values())) >= 3


def _history(spark, series):
    rows = []
    for (file_id, start, values, size) in series:
        for i, v in enumerate(values):
            rows.append(("srv", 7, "db", file_id, "f", "ROWS", "/d/f", "ONLINE", False,
                         size, v, None, None, None, "By 64 MB - Unrestricted",
                         dt.datetime.combine(start + dt.timedelta(days=i), dt.time(2, 0))))
    from decimal import Decimal

    rows = [tuple(Decimal(str(x)) if isinstance(x, float) else x for x in r) for r in rows]
    return spark.createDataFrame(rows, FILE_HISTORY_SCHEMA)


def test_forecast_recovers_trend_and_weekday_pattern(spark):
    start = dt.date(2026, 10, 5)  # a Monday
    pattern = [0.0, 5.0, 5.0, 5.0, 5.0, -10.0, -12.0]  # made-up weekday effect, Monday first

    def truth(i):
        return 1000.0 + 2.5 * i + pattern[(start + dt.timedelta(days=i)).weekday()]

    values = [round(truth(i), 2) for i in range(35)]
    history = _history(spark, [(1, start, values, 1100.0), (2, start, values[:10], 1100.0)])
    forecasts = forecast.file_growth_learned_forecast(history, horizon_days=14).collect()
    rows = [r for r in forecasts if r.file_id == 1]
    short = [r for r in forecasts if r.file_id == 2]
    assert len(rows) == len(short) == 14
    slope = statistics.linear_regression(range(10), values[:10]).slope
    assert all(r.points == 10 and r.trend_mb_per_day == pytest.approx(slope) for r in short)
    for r in rows:
        i = (r.forecast_date - start).days
        assert r.forecast_used_mb == pytest.approx(truth(i), abs=1e-6)
        assert r.trend_mb_per_day == pytest.approx(2.5)
        assert r.exceeds_current_size == (truth(i) > 1100.0)


def test_forecast_keeps_files_without_a_trend(spark):
    history = _history(spark, [(1, dt.date(2026, 10, 5), [12.0], 50.0), (2, dt.date(2026, 10, 5), [None, None], 50.0)])
    rows = forecast.file_growth_learned_forecast(history, horizon_days=2).collect()
    assert sorted((r.file_id, r.points, r.forecast_used_mb) for r in rows) == [(1, 1, None)] * 2 + [(2, 0, None)] * 2
