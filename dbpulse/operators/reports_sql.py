"""Plain-SQL statements (DuckDB) of the history reports and usage analyses, for comparison tests.

All build on the ``hist`` (index history) and ``snap`` (index snapshot) CTEs
of ``snapshot_sql``. Time bounds that default to the latest capture use the
latest ``captured_at`` of ``instance_polls``.
"""

from __future__ import annotations

from dbpulse.operators.snapshot_sql import history_ctes

KEY_HEAD = "server_id, database_id, index_id, partition_number, generation_at, create_statement"
NAMES = "database_name, schema_name, table_name, index_name, index_type"
USER_COUNTERS = "user_seeks, user_scans, user_lookups, user_updates"
USER_TIMES = "last_user_seek, last_user_scan, last_user_lookup, last_user_update"
SYSTEM_COUNTERS = "system_seeks, system_scans, system_lookups, system_updates"
SYSTEM_TIMES = "last_system_seek, last_system_scan, last_system_lookup, last_system_update"
SEEN = "index_metrics_checks, date_initially_checked, date_last_checked, started_at"
PROPERTIES = (
    "is_unique, is_unique_constraint, is_primary_key, is_disabled, is_hypothetical, "
    "allow_row_locks, allow_page_locks, fill_factor, has_filter, filter_definition"
)

BASE = history_ctes() + """,
cur AS (SELECT server_id, arg_max(started_at, captured_at) AS started_at FROM ip GROUP BY 1),
ca AS (
  SELECT h.* FROM hist h JOIN cur c ON c.server_id = h.server_id AND c.started_at = h.started_at
  WHERE h.is_disabled = false AND h.is_hypothetical = false
),
eligible AS (SELECT * FROM ca WHERE is_primary_key = false AND index_id > 1),
as_of AS (SELECT max(captured_at) AS t FROM instance_polls)
"""

INDEX_TOTALS_SQL = f"""
WITH {BASE},
t AS (
  SELECT index_key, CAST(sum(user_seeks) AS BIGINT) AS total_user_seeks,
    CAST(sum(user_scans) AS BIGINT) AS total_user_scans, CAST(sum(user_lookups) AS BIGINT) AS total_user_lookups,
    CAST(sum(user_updates) AS BIGINT) AS total_user_updates,
    CAST(sum(index_metrics_checks) AS BIGINT) AS total_index_metrics_checks,
    min(date_initially_checked) AS date_initially_checked, max(date_last_checked) AS date_last_checked
  FROM hist GROUP BY 1
),
l AS (SELECT * FROM hist QUALIFY row_number() OVER (PARTITION BY index_key ORDER BY started_at DESC) = 1)
SELECT l.server_id, l.database_id, l.index_id, l.partition_number, l.generation_at, l.create_statement,
  l.database_name, l.schema_name, l.table_name, l.index_name, l.index_type, l.rows, l.index_size_mb,
  l.user_seeks, l.user_scans, l.user_lookups, l.user_updates, l.index_metrics_checks, l.started_at,
  t.total_user_seeks, t.total_user_scans, t.total_user_lookups, t.total_user_updates,
  t.total_index_metrics_checks, t.date_initially_checked, t.date_last_checked, l.is_disabled,
  l.is_hypothetical, l.drop_statement
FROM l JOIN t ON t.index_key = l.index_key
"""

CURRENT_INDEX_USAGE_SQL = f"""
WITH {BASE}
SELECT {KEY_HEAD}, {NAMES}, {USER_COUNTERS}, {USER_TIMES}, {SYSTEM_COUNTERS}, {SYSTEM_TIMES}, {SEEN},
  drop_statement FROM ca
"""

CURRENT_INDEX_DETAILS_SQL = f"""
WITH {BASE}
SELECT {KEY_HEAD}, {NAMES}, rows, index_size_mb, {PROPERTIES}, {SEEN}, drop_statement FROM ca
"""

RARELY_USED_INDEXES_SQL = f"""
WITH {BASE}
SELECT {KEY_HEAD}, {NAMES}, {USER_COUNTERS}, {USER_TIMES}, rows, index_size_mb, {SEEN}, drop_statement
FROM eligible
WHERE CAST(user_seeks + user_scans + user_lookups AS HUGEINT) * 4 < CAST(user_updates AS HUGEINT)
   OR user_seeks + user_scans + user_lookups = 0
"""

INDEX_SCRIPTS_SQL = f"""
WITH {BASE}
SELECT server_id, {NAMES}, create_statement, drop_statement FROM ca
WHERE create_statement IS NOT NULL AND date_last_checked > (SELECT t FROM as_of) - INTERVAL 5 DAY
QUALIFY row_number() OVER (PARTITION BY server_id, {NAMES} ORDER BY date_last_checked DESC, index_key) = 1
"""

UNUSED_CTE = """
life AS (
  SELECT index_key, max(user_seeks + user_scans + user_lookups) AS max_reads,
    CAST(sum(user_updates) AS BIGINT) AS total_user_updates,
    CAST(sum(index_metrics_checks) AS BIGINT) AS total_index_metrics_checks,
    min(date_initially_checked) AS first_seen
  FROM hist GROUP BY 1
),
unused AS (
  SELECT e.server_id, e.database_id, e.index_id, e.partition_number, e.generation_at, e.create_statement,
    e.database_name, e.schema_name, e.table_name, e.index_name, e.index_type, e.rows, e.index_size_mb,
    l.total_user_updates, l.total_index_metrics_checks, l.first_seen AS date_initially_checked, e.drop_statement
  FROM eligible e JOIN life l ON l.index_key = e.index_key
  WHERE l.max_reads = 0 AND l.total_index_metrics_checks >= 7
)
"""

UNUSED_INDEXES_SQL = f"WITH {BASE}, {UNUSED_CTE} SELECT * FROM unused"

LARGEST_UNUSED_INDEXES_SQL = f"""
WITH {BASE}, {UNUSED_CTE},
s AS (
  SELECT server_id, database_name, schema_name, table_name, index_name, index_id,
    CAST(sum(index_size_mb) AS DECIMAL(18,2)) AS index_size_mb, max(drop_statement) AS drop_statement
  FROM unused GROUP BY 1, 2, 3, 4, 5, 6
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY server_id ORDER BY index_size_mb DESC,
    database_name NULLS FIRST, schema_name NULLS FIRST, table_name NULLS FIRST, index_name NULLS FIRST) AS INTEGER) AS rank
  FROM s
)
SELECT server_id, database_name, schema_name, table_name, index_name, index_id, rank, index_size_mb, drop_statement
FROM r WHERE rank <= 10
"""

UNUSED_INDEX_SPACE_SQL = f"""
WITH {BASE}, {UNUSED_CTE},
p AS (
  SELECT server_id, database_name, schema_name, table_name, index_id, sum(index_size_mb) AS size_mb,
    max(total_user_updates) AS total_user_updates
  FROM unused GROUP BY 1, 2, 3, 4, 5
)
SELECT server_id, database_name, CAST(count(*) AS BIGINT) AS unused_indexes,
  CAST(sum(size_mb) AS DECIMAL(18,2)) AS size_mb, CAST(sum(total_user_updates) AS BIGINT) AS total_user_updates
FROM p GROUP BY 1, 2
"""

_IDENTITY = (
    "server_id, database_id, database_name, schema_name, table_name, index_name, index_id, index_type, "
    "generation_at, create_statement"
)

BY_DATABASE_CTE = f"""
u AS (SELECT DISTINCT ON ({_IDENTITY}) * FROM ca ORDER BY {_IDENTITY}, date_last_checked DESC),
counted AS (
  SELECT server_id, database_id, arg_max(database_name, (date_last_checked, database_name)) AS database_name, CAST(count(*) AS BIGINT) AS indexes,
    CAST(sum(user_seeks + user_scans + user_lookups) AS BIGINT) AS reads,
    CAST(sum(user_updates) AS BIGINT) AS updates
  FROM u GROUP BY 1, 2
),
sized AS (SELECT server_id, database_id, CAST(sum(index_size_mb) AS DECIMAL(18,2)) AS size_mb FROM ca GROUP BY 1, 2),
rare AS (
  SELECT server_id, database_id, CAST(count(*) AS BIGINT) AS rarely_used FROM (
    SELECT DISTINCT {_IDENTITY} FROM eligible
    WHERE CAST(user_seeks + user_scans + user_lookups AS HUGEINT) * 4 < CAST(user_updates AS HUGEINT)
       OR user_seeks + user_scans + user_lookups = 0
  ) GROUP BY 1, 2
),
bydb AS (
  SELECT c.server_id, c.database_id, c.database_name, c.indexes, c.reads, c.updates,
    coalesce(s.size_mb, CAST(0 AS DECIMAL(18,2))) AS size_mb, coalesce(r.rarely_used, 0) AS rarely_used
  FROM counted c
  LEFT JOIN sized s ON s.server_id = c.server_id AND s.database_id = c.database_id
  LEFT JOIN rare r ON r.server_id = c.server_id AND r.database_id = c.database_id
)
"""

INDEX_USAGE_BY_DATABASE_SQL = f"WITH {BASE}, {BY_DATABASE_CTE} SELECT * FROM bydb"

FLEET_INDEX_SUMMARY_SQL = f"""
WITH {BASE}, {UNUSED_CTE}, {BY_DATABASE_CTE},
un AS (
  SELECT server_id, CAST(count(*) AS BIGINT) AS unused FROM (
    SELECT DISTINCT server_id, database_name, schema_name, table_name, index_id FROM unused
  ) GROUP BY 1
)
SELECT b.server_id, CAST(count(*) AS BIGINT) AS databases, CAST(sum(b.indexes) AS BIGINT) AS indexes,
  CAST(sum(b.size_mb) AS DECIMAL(18,2)) AS size_mb, CAST(sum(b.rarely_used) AS BIGINT) AS rarely_used,
  coalesce(max(un.unused), 0) AS unused
FROM bydb b LEFT JOIN un ON un.server_id = b.server_id
GROUP BY b.server_id
"""

PER_CAPTURE_CTE = """
pc AS (
  SELECT DISTINCT ON (server_id, database_id, object_id, index_id, captured_at) * FROM snap
),
deltas AS (
  SELECT server_id, database_id, object_id, index_id, captured_at, started_at, reads, updates,
    CASE WHEN prev_epoch IS NULL OR prev_epoch <> started_at OR reads < prev_reads THEN reads
         ELSE reads - prev_reads END AS read_delta,
    CASE WHEN prev_epoch IS NULL OR prev_epoch <> started_at OR updates < prev_updates THEN updates
         ELSE updates - prev_updates END AS update_delta
  FROM (
    SELECT *, lag(started_at) OVER w AS prev_epoch, lag(reads) OVER w AS prev_reads,
      lag(updates) OVER w AS prev_updates
    FROM (
      SELECT server_id, database_id, object_id, index_id, captured_at, started_at,
        CAST(user_seeks + user_scans + user_lookups AS BIGINT) AS reads, CAST(user_updates AS BIGINT) AS updates
      FROM pc
    )
    WINDOW w AS (PARTITION BY server_id, database_id, object_id, index_id ORDER BY captured_at)
  )
)
"""

INDEX_USAGE_DELTAS_SQL = f"WITH {BASE}, {PER_CAPTURE_CTE} SELECT * FROM deltas"

INDEX_USAGE_TREND_SQL = f"""
WITH {BASE}, {PER_CAPTURE_CTE},
b AS (SELECT t AS e, t - INTERVAL 7 DAY AS m, t - INTERVAL 14 DAY AS s FROM as_of),
g AS (
  SELECT server_id, database_id, object_id, index_id,
    CAST(sum(CASE WHEN captured_at > m AND captured_at <= e THEN read_delta ELSE 0 END) AS BIGINT) AS recent_reads,
    CAST(sum(CASE WHEN captured_at > s AND captured_at <= m THEN read_delta ELSE 0 END) AS BIGINT) AS prior_reads
  FROM deltas, b WHERE captured_at > s AND captured_at <= e
  GROUP BY 1, 2, 3, 4
)
SELECT *, recent_reads - prior_reads AS change,
  CASE WHEN recent_reads > prior_reads THEN 'up' WHEN recent_reads < prior_reads THEN 'down' ELSE 'flat' END
    AS direction
FROM g
"""

INDEX_LAST_READ_SQL = f"""
WITH {BASE},
last AS (SELECT server_id, database_id, max(captured_at) AS captured_at FROM snap GROUP BY 1, 2),
present AS (
  SELECT DISTINCT s.server_id, s.database_id, s.object_id, s.index_id FROM snap s
  JOIN last l ON l.server_id = s.server_id AND l.database_id = s.database_id AND l.captured_at = s.captured_at
),
life AS (
  SELECT server_id, database_id, object_id, index_id,
    max(greatest(coalesce(last_user_seek, last_user_scan, last_user_lookup),
                 coalesce(last_user_scan, last_user_seek, last_user_lookup),
                 coalesce(last_user_lookup, last_user_seek, last_user_scan))) AS last_read_at,
    arg_max_null(database_name, captured_at) AS database_name, arg_max_null(schema_name, captured_at) AS schema_name,
    arg_max_null(table_name, captured_at) AS table_name, arg_max_null(index_name, captured_at) AS index_name,
    max(captured_at) AS latest
  FROM snap GROUP BY 1, 2, 3, 4
)
SELECT l.server_id, l.database_id, l.object_id, l.index_id, l.database_name, l.schema_name, l.table_name,
  l.index_name, l.last_read_at,
  CAST(floor((epoch_us((SELECT t FROM as_of)) - epoch_us(l.last_read_at)) / 86400000000.0) AS BIGINT)
    AS days_since_read
FROM life l JOIN present p ON p.server_id = l.server_id AND p.database_id = l.database_id
  AND p.object_id = l.object_id AND p.index_id = l.index_id
"""

TOP_USED_INDEXES_SQL = f"""
WITH {BASE},
pc AS (SELECT DISTINCT ON (server_id, database_id, object_id, index_id, captured_at) * FROM snap),
ep AS (
  SELECT server_id, database_id, object_id, index_id, started_at,
    arg_max_null(user_seeks + user_scans + user_lookups, captured_at) AS epoch_reads
  FROM pc GROUP BY 1, 2, 3, 4, 5
),
names AS (
  SELECT DISTINCT ON (server_id, database_id, object_id, index_id) server_id, database_id, object_id, index_id,
    database_name, schema_name, table_name, index_name
  FROM pc ORDER BY server_id, database_id, object_id, index_id, captured_at DESC
),
life AS (
  SELECT server_id, database_id, object_id, index_id, CAST(sum(epoch_reads) AS BIGINT) AS lifetime_reads
  FROM ep GROUP BY 1, 2, 3, 4
),
r AS (
  SELECT l.*, CAST(row_number() OVER (PARTITION BY server_id, database_id
    ORDER BY lifetime_reads DESC, index_id, object_id) AS INTEGER) AS rank
  FROM life l
)
SELECT r.server_id, r.database_id, r.object_id, r.index_id, r.rank, n.database_name, n.schema_name,
  n.table_name, n.index_name, r.lifetime_reads
FROM r JOIN names n ON n.server_id = r.server_id AND n.database_id = r.database_id
  AND n.object_id = r.object_id AND n.index_id = r.index_id
WHERE r.rank <= 10
"""

INDEX_SIZE_GROWTH_SQL = f"""
WITH {BASE},
c AS (
  SELECT server_id, database_id, object_id, index_id, captured_at,
    CAST(sum(index_size_mb) AS DECIMAL(18,2)) AS size_mb, max(rows) AS rows
  FROM snap GROUP BY 1, 2, 3, 4, 5
),
e AS (
  SELECT server_id, database_id, object_id, index_id,
    min(captured_at) AS first_captured_at, max(captured_at) AS last_captured_at,
    arg_min_null(size_mb, captured_at) AS first_size_mb, arg_max_null(size_mb, captured_at) AS last_size_mb,
    arg_min_null(rows, captured_at) AS first_rows, arg_max_null(rows, captured_at) AS last_rows
  FROM c GROUP BY 1, 2, 3, 4
)
SELECT server_id, database_id, object_id, index_id, first_captured_at, last_captured_at, first_size_mb,
  last_size_mb, CAST(last_size_mb - first_size_mb AS DECIMAL(18,2)) AS size_change_mb, first_rows, last_rows,
  last_rows - first_rows AS rows_change
FROM e
"""

INDEX_DEFINITION_CHANGES_SQL = f"""
WITH {BASE},
c AS (
  SELECT server_id, database_name, schema_name, table_name, index_name, captured_at,
    max(create_statement) AS new_statement
  FROM snap WHERE index_name IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
),
l AS (
  SELECT *, lag(captured_at) OVER w AS previous_captured_at, lag(new_statement) OVER w AS old_statement
  FROM c WINDOW w AS (PARTITION BY server_id, database_name, schema_name, table_name, index_name ORDER BY captured_at)
)
SELECT server_id, database_name, schema_name, table_name, index_name, captured_at, previous_captured_at,
  old_statement, new_statement
FROM l WHERE previous_captured_at IS NOT NULL AND old_statement IS DISTINCT FROM new_statement
"""
