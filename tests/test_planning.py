"""Cleanup and growth plans, change impact, lineage of copies and imported history, against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from dbpulse.operators import copies, definitions, history, usage, volumes
from dbpulse.operators.snapshot import index_snapshot
from dbpulse.plans import index_jobs
from dbpulse.schemas import FILE_HISTORY_SCHEMA, READABLE_TABLES, SIDE_TABLES
from dbpulse.sources.captures import load_captures
from rows import spark_rows

DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 10, 1)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Snapshot rows and index columns, written once."""
    path, cat = str(tmp_path_factory.mktemp("stored")), load_captures(spark, data_dir("sf0.01"))
    index_snapshot(cat).write.parquet(f"{path}/snapshot")
    cat.index_column_list.write.parquet(f"{path}/columns")
    return spark.read.parquet(f"{path}/snapshot"), spark.read.parquet(f"{path}/columns")


@pytest.fixture(scope="module")
def series(stored):
    """Each index's captures in order: time, script, size, and its deltas."""
    found: dict[tuple, dict] = collections.defaultdict(dict)
    for r in stored[0].collect():
        at = found[r.server_id, r.database_id, r.object_id, r.index_id].setdefault(r.captured_at, {"row": r, "size": Decimal(0)})
        at["size"] += r.index_size_mb
    for captures in found.values():
        before = None
        for at in sorted(captures):
            row = captures[at]["row"]
            now = (row.started_at, row.user_seeks + row.user_scans + row.user_lookups, row.user_updates)
            captures[at]["reads"] = now[1]
            captures[at]["deltas"] = tuple(v if before is None or before[0] != now[0] or v < b else v - b for v, b in zip(now[1:], (before or now)[1:], strict=True))
            before = now
    return found


def test_change_impact(stored, series):
    expected = []
    for index, captures in series.items():
        times = sorted(captures)
        for previous, at in zip(times, times[1:], strict=False):
            old, new = captures[previous], captures[at]
            if old["row"].create_statement != new["row"].create_statement:
                before = [captures[t]["deltas"] for t in times if previous - 7 * DAY < t <= previous]
                after = [captures[t]["deltas"] for t in times if at < t <= at + 7 * DAY]
                sums = [sum(d[i] for d in side) for i in (0, 1) for side in (before, after)]
                expected.append((*index, at, previous, old["row"].create_statement, new["row"].create_statement, len(before), len(after), *sums, old["size"], new["size"]))
    assert len(expected) > 3
    assert collections.Counter(map(tuple, usage.index_change_impact(stored[0]).collect())) == collections.Counter(expected)


def test_cleanup_plan(spark, stored, series):
    snapshot, columns = stored
    latest: dict[tuple, dt.datetime] = {}
    for index, captures in series.items():
        latest[index[:2]] = max(latest.get(index[:2], START), max(captures))
    parts = collections.defaultdict(list)
    for c in columns.collect():
        parts[c.server_id, c.database_id, c.object_id, c.index_id, c.captured_at].append(c)
    tables = collections.defaultdict(dict)
    for index, captures in series.items():
        at = latest[index[:2]]
        if at not in captures:
            continue
        row, own = captures[at]["row"], parts[*index, at]
        keys = [(c.column_name, c.is_descending_key) for c in sorted(own, key=lambda c: c.key_ordinal) if c.key_ordinal > 0 and not c.is_included_column]
        if row.index_type == "NONCLUSTERED" and keys and row.is_disabled is False and row.is_hypothetical is False:
            unread = len(captures) >= 7 and not any(c["reads"] for c in captures.values())
            tables[index[:3]][index[3]] = (row, keys, {c.column_name for c in own if c.is_included_column}, unread, sum(c["deltas"][1] for c in captures.values()))

    def holds(x, y) -> bool:
        return not x[3] and x[0].filter_definition == y[0].filter_definition and x[1][: len(y[1])] == y[1] and y[2] <= {name for name, _ in x[1]} | x[2]

    expected = {}
    for table, indexes in tables.items():
        covers = {i: [j for j in indexes if j != i and holds(indexes[j], indexes[i]) and (j < i or not holds(indexes[i], indexes[j]))] for i in indexes}
        free = {i for i, x in indexes.items() if (x[0].is_unique, x[0].is_unique_constraint, x[0].is_primary_key) == (False, False, False)}
        going = {i for i in free if indexes[i][3] or covers[i]}
        for i in going:
            expected[*table, i] = ("unused", None, indexes[i][4]) if indexes[i][3] else ("covered", min(set(covers[i]) - going), indexes[i][4])
    found = definitions.index_cleanup_plan(snapshot, columns).collect()
    assert {tuple(r[:4]): (r.reason, r.kept_index_id, r.total_updates) for r in found} == expected
    assert len(found) == len(expected) > 5


def test_covering_chains_and_twins(spark):
    """Index 5 covers 4 covers 3; 6 and 7 cover each other; 8 is never read."""

    def index(number: int, keys: str, included: str = "", unread: bool = False) -> tuple:
        return ("s", START, 1, 1, number, None, [f"[{k}] ASC" for k in keys], list(included), list(keys + included), unread)

    rows = [index(3, "a"), index(4, "ab"), index(5, "abc"), index(6, "x", "y"), index(7, "x", "y"), index(8, "xz", "y", True)]
    table = spark.createDataFrame(rows, "server_id string, captured_at timestamp_ntz, database_id int, object_id int, index_id int, filter_definition string, key_list array<string>, included array<string>, columns array<string>, unread boolean")
    pairs = {(r.index_id, r.covering_index_id) for r in definitions.covering_pairs(table).collect()}
    assert pairs == {(3, 4), (3, 5), (4, 5), (7, 6)}


def test_copy_lineage(spark):
    pick = random.Random(2)
    names, servers = ["Sales", "sales", "HR", "Web", None], ["s1", "s2", "outside", None]
    restores = [
        (pick.choice(servers[:2]), i, pick.choice(names), START + DAY * pick.randrange(40) if i % 9 else None,
         pick.choice(servers), pick.choice(names), START + DAY * pick.randrange(40) if i % 7 else None)
        for i in range(150)
    ]
    # A chain of 20 copies, each of the one before.
    restores += [("s3", 200 + i, f"copy{i + 1}", START + DAY * (i + 1), "s3", f"COPY{i}", START + DAY * (i + 0.5)) for i in range(20)]
    events = [(s, START + DAY * poll, START, i, name if poll else "old name", at) for s, i, name, at, *_ in restores for poll in (0, 1, 1)]
    sources = [(s, START, START, i, server, name, None, done) for s, i, _, _, server, name, done in restores if i % 11 or i >= 200]

    def source(r):
        return r[4:] if r[1] % 11 or r[1] >= 200 else (None, None, None)

    def before(r):
        server, name, done = source(r)
        if None in (server, name, done, r[3]):
            return None
        into = [o for o in restores if o[0] == server and o[2] and o[3] and o[2].lower() == name.lower() and o[3] < min(done, r[3])]
        return max(into, key=lambda o: (o[3], o[1]), default=None)

    expected = []
    for r in restores:
        hops, end = 1, r
        while following := before(end):
            hops, end = hops + 1, following
        server, name, _ = source(r)
        in_place = None if None in (server, name, r[2]) else server == r[0] and name.lower() == r[2].lower()
        expected.append((*r[:4], server, name, in_place, hops, *source(end)[:2]))
    tables = (spark.createDataFrame(rows, READABLE_TABLES[name]) for rows, name in ((events, "restore_events"), (sources, "restore_sources")))
    found = copies.database_copy_lineage(*tables).collect()
    assert collections.Counter(map(tuple, found)) == collections.Counter(expected)
    assert max(r.hops for r in found) == 20


def file_row(file_id: int, path: str, day: int, size: int, used: int) -> tuple:
    mb = Decimal(size), Decimal(used), None, Decimal(size - used), None
    return ("s", 5, "Sales", file_id, f"file{file_id}", "ROWS", path, "ONLINE", False, *mb, "By 64 MB - Unrestricted", START + DAY * day)


def test_volumes_and_growth(spark):
    """Nested mount points, an enlarged disk, a full-grown file, and one on no volume."""
    mb = 1_048_576
    paths = {1: "E:\\a.mdf", 2: "E:\\Data\\b.mdf", 3: "E:\\Data\\c.mdf", 4: "Z:\\d.mdf", 5: "E:\\Database\\e.mdf"}
    files = spark.createDataFrame([file_row(i, path, day, 1000, 800 + 10 * day) for i, path in paths.items() for day in range(11)], FILE_HISTORY_SCHEMA)
    stats = [("s", START + DAY * day, START, mount, (1000 + 500 * (day > 5)) * mb, (1000 + 500 * (day > 5) - 100 - pace * day) * mb)
             for mount, pace in (("E:\\", 0), ("E:\\Data\\", 20)) for day in range(11)]
    disks = spark.createDataFrame(stats, SIDE_TABLES["volume_stats"])
    forecast = {r.volume_mount_point: tuple(r)[2:] for r in volumes.disk_full_forecast(disks, files).collect()}
    assert forecast["E:\\"] == (1500.0, 1400.0, 0.0, None, 2, Decimal(2000))
    total, free, slope, days, count, held = forecast["E:\\Data\\"]
    assert (total, free, count, held) == (1500.0, 1200.0, 2, Decimal(2000))
    assert slope == pytest.approx(20) and days == pytest.approx(60)

    limits = {1: -1, 2: 128 * 1050, 3: 128 * 900, 4: -1, 5: 0}
    sizes = [("s", START + DAY * 10, START, 5, i, f"file{i}", "ROWS", paths[i], "ONLINE", False, 128_000, None, False, 64, limit) for i, limit in limits.items()]
    plan = volumes.file_growth_plan(files, spark.createDataFrame(sizes, READABLE_TABLES["database_file_stats"]), disks, START + DAY * 10, 200)
    found = {r.file_id: (round(r.needed_mb), round(r.grow_mb), r.volume_mount_point, r.available_mb, r.fits) for r in plan.collect()}
    # Each file needs 200 days x 10 MB less its 100 free MB; E:\ has room for neither of its two together.
    assert found == {
        1: (1900, 1900, "E:\\", 1400.0, False), 2: (1900, 50, "E:\\Data\\", 1200.0, True), 3: (1900, 0, "E:\\Data\\", 1200.0, True),
        4: (1900, 1900, None, None, None), 5: (1900, 1900, "E:\\", 1400.0, False),
    }


def test_lifetime_usage_counts_an_open_epoch_once(spark):
    def row(epoch: int, last: int, seeks: int, history_id: int | None = None, name: str | None = "ix") -> tuple:
        return ("s", "Sales", "dbo", "t", name, "HEAP", START + DAY * epoch, seeks, 0, 0, 1, START + DAY * epoch, START + DAY * last, history_id)

    schema = "server_id string, database_name string, schema_name string, table_name string, index_name string, index_type string, started_at timestamp_ntz, user_seeks bigint, user_scans bigint, user_lookups bigint, user_updates bigint, date_initially_checked timestamp_ntz, date_last_checked timestamp_ntz, history_id bigint"
    collected = spark.createDataFrame([row(10, 30, 70), row(10, 30, 70), row(10, 12, 20), row(40, 50, 5)], schema)
    imported = spark.createDataFrame([row(10, 11, 15, 1), row(0, 9, 100, 2), row(0, 9, 100, 3), row(0, 5, 60, 4), row(0, 9, 8, 5, None)], schema)
    found = {r.index_name: (r.epochs, r.imported_epochs, r.total_user_seeks, r.date_initially_checked, r.date_last_checked) for r in history.lifetime_usage(collected, imported).collect()}
    assert found == {"ix": (3, 1, 175, START, START + DAY * 50), None: (1, 1, 8, START, START + DAY * 9)}


def test_policies_share_one_history(spark, tmp_path):
    source, root = data_dir("sf0.001"), str(tmp_path)
    everything = index_jobs.collect_index_metrics(spark, source, str(tmp_path / "all"))
    narrow = index_jobs.collect_index_metrics_by_policy(spark, source, root, excluded=["tenant_0000_Staging"], policy={"Sales": "clustered"}, selector="ALL")
    names, types = F.col("database_name"), F.col("index_type")
    wanted = (names == "Sales") & (types == "CLUSTERED") | ~names.isin("Sales", "tenant_0000_Staging")
    assert spark_rows(narrow) == spark_rows(everything.where(wanted))
    wider = index_jobs.collect_index_metrics_by_policy(spark, source, root, excluded=[], policy={}, selector="ALL")
    assert spark_rows(wider) == spark_rows(everything)
    again = index_jobs.collect_index_metrics_by_policy(spark, source, root, excluded=[], policy={"Sales": "CLUSTERED"}, selector="HEAP")
    assert again.count() < everything.count()
    assert spark_rows(index_jobs.IndexWarehouse(spark, root).history()) == spark_rows(everything)


def test_importing_twice_adds_nothing(spark, tmp_path):
    warehouse = index_jobs.IndexWarehouse(spark, str(tmp_path))
    rows = load_captures(spark, data_dir("sf0.001")).stored_index_metrics
    first = spark_rows(warehouse.import_history(rows))
    assert spark_rows(warehouse.import_history(rows)) == first and sum(first.values()) == rows.count()
