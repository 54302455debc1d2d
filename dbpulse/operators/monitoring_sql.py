"""Plain-SQL statements (DuckDB) of the monitoring and estate operators, for comparison tests."""

from __future__ import annotations

from dbpulse.operators.snapshot_sql import DEDUPED_CTES, GENERATION_CTES, USAGE_COLUMNS, snapshot_ctes

TWELVE_TABLES = (
    "instance_polls", "database_list", "restore_events", "object_list", "filegroup_list", "index_list",
    "index_column_list", "partition_list", "partition_pages", "index_usage_counters", "database_file_stats",
    "master_file_paths",
)
REQUIRED_TABLES_SQL = (
    "['database_file_stats', 'database_list', 'index_list', 'instance_polls', 'master_file_paths', "
    "'object_list', 'partition_list', 'partition_pages']"
)

SERVER_EPOCHS_SQL = """
WITH e AS (
  SELECT server_id, started_at, min(captured_at) AS first_captured_at, max(captured_at) AS last_captured_at,
         CAST(count(DISTINCT captured_at) AS BIGINT) AS captures
  FROM instance_polls GROUP BY 1, 2
)
SELECT e.*, (SELECT min(n.started_at) FROM e n WHERE n.server_id = e.server_id AND n.started_at > e.started_at)
  AS next_started_at
FROM e
"""

DATABASE_RESTORES_SQL = """
SELECT server_id, restore_history_id, max(destination_database_name) AS destination_database_name,
       max(restore_date) AS restore_date, min(captured_at) AS first_captured_at
FROM restore_events GROUP BY 1, 2
"""

DATABASE_INVENTORY_SQL = f"""
WITH {DEDUPED_CTES}, {GENERATION_CTES},
last AS (SELECT server_id, max(captured_at) AS captured_at FROM dl GROUP BY 1)
SELECT d.server_id, d.database_id, d.database_name, d.state, d.source_database_id, d.created_at,
       g.generation_at, d.database_id BETWEEN 1 AND 4 AS is_system, d.captured_at
FROM dl d JOIN last l ON l.server_id = d.server_id AND l.captured_at = d.captured_at
LEFT JOIN gen g ON g.server_id = d.server_id AND g.captured_at = d.captured_at AND g.database_id = d.database_id
"""

_PER_POLL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, server_id, captured_at, min(landed_at) AS first_landed_at, "
    f"max(landed_at) AS last_landed_at FROM {t} GROUP BY 2, 3"
    for t in TWELVE_TABLES
)

CAPTURE_COMPLETENESS_SQL = f"""
WITH p AS ({_PER_POLL}),
g AS (
  SELECT server_id, captured_at, list_sort(list(DISTINCT table_name)) AS tables_present,
         max(last_landed_at) AS last_landed_at
  FROM p GROUP BY 1, 2
)
SELECT server_id, captured_at, tables_present,
       list_sort(list_filter({REQUIRED_TABLES_SQL}, lambda x: NOT list_contains(tables_present, x))) AS tables_missing,
       last_landed_at
FROM g
"""

CAPTURE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT server_id, CAST(captured_at AS DATE) AS day FROM instance_polls),
s AS (SELECT server_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
every_day AS (
  SELECT server_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM s
)
SELECT e.server_id, e.day AS missing_date FROM every_day e
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.server_id = e.server_id AND d.day = e.day)
"""

LATE_CAPTURES_SQL = f"""
WITH p AS ({_PER_POLL})
SELECT table_name, server_id, captured_at, first_landed_at,
       (epoch_us(first_landed_at) - epoch_us(captured_at)) / 3600000000.0 AS lateness_hours
FROM p WHERE (epoch_us(first_landed_at) - epoch_us(captured_at)) / 3600000000.0 > 24
"""


def _orphan(name: str, child: str, parent: str, match: tuple[str, ...], row: tuple[str, ...], where: str = "TRUE") -> str:
    """Count distinct child rows (by ``row`` keys) with no parent row on ``match`` keys."""
    head = ("server_id", "captured_at", "database_id")
    cols = tuple(dict.fromkeys((*head, *match, *row)))
    on = " AND ".join(f"p.{k} = c.{k}" for k in (*head, *match))
    return (
        f"SELECT '{name}' AS check_name, c.server_id, c.captured_at, CAST(count(*) AS BIGINT) AS orphans "
        f"FROM (SELECT DISTINCT {', '.join(cols)} FROM {child} WHERE {where}) c "
        f"WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE {on}) GROUP BY 2, 3"
    )


CATALOG_ORPHANS_SQL = "SELECT * FROM (" + " UNION ALL ".join([
    _orphan("index_without_object", "index_list", "object_list", ("object_id",), ("index_id",)),
    _orphan("column_without_index", "index_column_list", "index_list", ("object_id", "index_id"), ("index_column_id",)),
    _orphan("partition_without_index", "partition_list", "index_list", ("object_id", "index_id"), ("partition_number",)),
    _orphan("pages_without_partition", "partition_pages", "partition_list",
            ("object_id", "index_id", "partition_number"), ()),
    _orphan("usage_without_index", "index_usage_counters", "index_list", ("object_id", "index_id"), ()),
    _orphan("filegroup_missing", "index_list", "filegroup_list", ("data_space_id",), ("object_id", "index_id"),
            "data_space_id < 65601"),
    _orphan("file_without_path", "database_file_stats", "master_file_paths", ("file_id",), ()),
]) + ") WHERE orphans > 0"

DISABLED_AND_HYPOTHETICAL_INDEXES_SQL = f"""
WITH {DEDUPED_CTES},
last AS (SELECT server_id, database_id, max(captured_at) AS captured_at FROM il GROUP BY 1, 2)
SELECT i.server_id, i.database_id, i.object_id, i.index_id, d.database_name, o.schema_name, o.table_name,
       i.index_name, i.index_type, i.is_disabled, i.is_hypothetical, i.captured_at
FROM il i
JOIN last l ON l.server_id = i.server_id AND l.database_id = i.database_id AND l.captured_at = i.captured_at
JOIN ol o ON o.server_id = i.server_id AND o.captured_at = i.captured_at AND o.database_id = i.database_id
  AND o.object_id = i.object_id
LEFT JOIN dl d ON d.server_id = i.server_id AND d.captured_at = i.captured_at AND d.database_id = i.database_id
WHERE i.is_disabled OR i.is_hypothetical
"""

HEAP_TABLES_SQL = f"""
WITH {snapshot_ctes()},
last AS (SELECT server_id, database_id, max(captured_at) AS captured_at FROM snap GROUP BY 1, 2),
ls AS (
  SELECT s.* FROM snap s JOIN last l
    ON l.server_id = s.server_id AND l.database_id = s.database_id AND l.captured_at = s.captured_at
),
nc AS (
  SELECT server_id, database_id, object_id, CAST(count(DISTINCT index_id) AS BIGINT) AS n
  FROM ls WHERE index_type = 'NONCLUSTERED' GROUP BY 1, 2, 3
),
h AS (
  SELECT server_id, database_id, object_id, max(database_name) AS database_name, max(schema_name) AS schema_name,
         max(table_name) AS table_name, max(rows) AS rows
  FROM ls WHERE index_type = 'HEAP' GROUP BY 1, 2, 3
)
SELECT h.*, coalesce(nc.n, 0) AS nonclustered_indexes
FROM h LEFT JOIN nc ON nc.server_id = h.server_id AND nc.database_id = h.database_id AND nc.object_id = h.object_id
"""

_LOWER = " + ".join(f"(CASE WHEN {c} < prev_{c} THEN 1 ELSE 0 END)" for c in USAGE_COLUMNS)
_LAGS = ", ".join(
    f"lag({c}) OVER w AS prev_{c}" for c in ("captured_at", "started_at", *USAGE_COLUMNS)
)

COUNTER_RESETS_SQL = f"""
WITH {DEDUPED_CTES},
u AS (
  SELECT i.server_id, i.captured_at, i.database_id, i.object_id, i.index_id,
    {", ".join(f"coalesce(c.{x}, 0) AS {x}" for x in USAGE_COLUMNS)}
  FROM (SELECT DISTINCT server_id, captured_at, database_id, object_id, index_id FROM il) i
  LEFT JOIN iuc c ON c.server_id = i.server_id AND c.captured_at = i.captured_at
    AND c.database_id = i.database_id AND c.object_id = i.object_id AND c.index_id = i.index_id
),
s AS (SELECT u.*, p.started_at FROM u JOIN ip p ON p.server_id = u.server_id AND p.captured_at = u.captured_at),
l AS (
  SELECT *, {_LAGS} FROM s
  WINDOW w AS (PARTITION BY server_id, database_id, object_id, index_id ORDER BY captured_at)
)
SELECT server_id, database_id, object_id, index_id, captured_at, prev_captured_at AS previous_captured_at,
       started_at, CAST({_LOWER} AS INTEGER) AS counters_reset
FROM l WHERE prev_started_at = started_at AND ({_LOWER}) > 0
"""

RESTART_EVENTS_SQL = """
WITH e AS (SELECT server_id, started_at, min(captured_at) AS first_captured_at FROM instance_polls GROUP BY 1, 2)
SELECT *, lag(started_at) OVER (PARTITION BY server_id ORDER BY started_at) AS previous_started_at FROM e
"""
