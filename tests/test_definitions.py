"""Definition checks, script export and approximate aggregates."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from dbpulse.operators import definitions_sql, reports_sql
from dbpulse.operators.snapshot_sql import snapshot_ctes
from dbpulse.plans import usage_jobs
from rows import assert_same_rows


def test_duplicate_indexes(spark, sf_small, duck_small):
    n = assert_same_rows(usage_jobs.duplicate_indexes(spark, sf_small), duck_small, definitions_sql.DUPLICATE_INDEXES_SQL)
    assert n > 0


def test_overlapping_indexes(spark, sf_small, duck_small):
    n = assert_same_rows(
        usage_jobs.overlapping_indexes(spark, sf_small), duck_small, definitions_sql.OVERLAPPING_INDEXES_SQL
    )
    assert n > 0


def test_export_index_scripts(spark, sf_small, duck_small, tmp_path):
    target = str(tmp_path / "scripts")
    rows = usage_jobs.export_index_scripts(spark, sf_small, target)
    assert_same_rows(rows, duck_small, definitions_sql.EXPORT_INDEX_SCRIPTS_SQL)
    expected = defaultdict(list)
    for r in sorted(
        rows.collect(),
        key=lambda r: (r.schema_name or "", r.table_name or "", r.index_name or "", r.index_id),
    ):
        expected[(r.server_id, r.database_name)] += [s for s in (r.create_statement, r.drop_statement) if s]
    written = {}
    for server_dir in os.listdir(target):
        if not server_dir.startswith("server_id="):
            continue
        for db_dir in os.listdir(os.path.join(target, server_dir)):
            files = [f for f in os.listdir(os.path.join(target, server_dir, db_dir)) if f.startswith("part-")]
            assert len(files) == 1
            with open(os.path.join(target, server_dir, db_dir, files[0]), encoding="utf-8") as fh:
                written[(server_dir, db_dir)] = fh.read().splitlines()
    assert sum(len(v) for v in written.values()) == sum(len(v) for v in expected.values())
    assert len(written) == len([k for k, v in expected.items() if v])


def test_approx_read_quantiles_within_bound(spark, sf_small, duck_small):
    got = {r.server_id: r for r in usage_jobs.approx_read_quantiles(spark, sf_small).collect()}
    exact = defaultdict(list)
    for server, delta in duck_small.sql(
        "WITH " + reports_sql.BASE + ", " + reports_sql.PER_CAPTURE_CTE + " SELECT server_id, read_delta FROM deltas"
    ).fetchall():
        exact[server].append(delta)
    assert set(got) == set(exact)
    for server, values in exact.items():
        values.sort()
        n = len(values)
        assert got[server].n == n
        for q, v in ((0.5, got[server].p50), (0.9, got[server].p90), (0.99, got[server].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (server, q, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_distinct_definitions_within_bound(spark, sf_small, duck_small):
    got = {r.server_id: r.definitions for r in usage_jobs.approx_distinct_definitions(spark, sf_small).collect()}
    exact = dict(
        duck_small.sql(
            "WITH " + snapshot_ctes() + " SELECT server_id, count(DISTINCT create_statement) FROM snap GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for server, count in exact.items():
        assert abs(got[server] - count) <= 0.05 * count
