"""DuckDB statements of table activity, the thinned usage log, restore audits and withdrawn captures."""

from __future__ import annotations

from dbpulse.operators.reports_sql import BASE, PER_CAPTURE_CTE
from dbpulse.operators.snapshot_sql import CAPTURE_TABLE_NAMES, history_ctes, snapshot_ctes

DAILY_TABLE_ACTIVITY_SQL = f"""
WITH {BASE}, {PER_CAPTURE_CTE},
spans AS (
  SELECT *, CASE WHEN since >= captured_at THEN captured_at - INTERVAL 1 MICROSECOND ELSE since END AS began,
    since >= captured_at AS instant
  FROM (
    SELECT *, CASE WHEN previous > started_at THEN previous ELSE started_at END AS since FROM (
      SELECT *, lag(captured_at) OVER (PARTITION BY server_id, database_id, object_id, index_id ORDER BY captured_at) AS previous
      FROM deltas
    )
  )
),
days AS (
  SELECT *, CAST(unnest(generate_series(
      date_trunc('day', CASE WHEN instant THEN captured_at ELSE began END),
      date_trunc('day', CASE WHEN instant THEN captured_at ELSE captured_at - INTERVAL 1 MICROSECOND END),
      INTERVAL 1 DAY)) AS TIMESTAMP) AS midnight
  FROM spans
),
shares AS (
  SELECT *, CASE WHEN instant THEN 1.0::DOUBLE ELSE
      (epoch_us(least(captured_at, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(began, midnight)))::DOUBLE
      / (epoch_us(captured_at) - epoch_us(began)) END AS share
  FROM days
),
names AS (
  SELECT DISTINCT ON (server_id, database_id, object_id) server_id, database_id, object_id, database_name, schema_name, table_name
  FROM snap ORDER BY server_id, database_id, object_id, captured_at DESC
)
SELECT s.server_id, s.database_id, s.object_id, CAST(midnight AS DATE) AS activity_date,
  any_value(n.database_name) AS database_name, any_value(n.schema_name) AS schema_name, any_value(n.table_name) AS table_name,
  sum(read_delta * share) AS reads, sum(CASE WHEN index_id IN (0, 1) THEN update_delta * share ELSE 0 END) AS writes
FROM shares s JOIN names n ON n.server_id = s.server_id AND n.database_id = s.database_id AND n.object_id = s.object_id
GROUP BY 1, 2, 3, 4
"""

USAGE_LOG_SQL = f"""
WITH {BASE}, {PER_CAPTURE_CTE},
aged AS (
  SELECT d.*, d.captured_at > p.latest - INTERVAL 30 DAY AS recent
  FROM deltas d JOIN (SELECT server_id, max(captured_at) AS latest FROM instance_polls GROUP BY 1) p ON p.server_id = d.server_id
),
marked AS (
  SELECT *,
    row_number() OVER w = 1 AS first_row,
    row_number() OVER (PARTITION BY server_id, database_id, object_id, index_id, recent, date_trunc('week', captured_at)
                       ORDER BY captured_at DESC) = 1 AS closes_week,
    lag(started_at) OVER w <> started_at OR lag(reads) OVER w > reads OR lag(updates) OVER w > updates AS after_reset,
    lead(started_at) OVER w <> started_at OR lead(reads) OVER w < reads OR lead(updates) OVER w < updates AS before_reset
  FROM aged WINDOW w AS (PARTITION BY server_id, database_id, object_id, index_id ORDER BY captured_at)
),
kept AS (SELECT * FROM marked WHERE recent OR first_row OR closes_week OR after_reset OR before_reset)
SELECT server_id, database_id, object_id, index_id, captured_at, started_at, reads, updates,
  CASE WHEN lag(started_at) OVER w = started_at AND lag(reads) OVER w <= reads
       THEN reads - lag(reads) OVER w ELSE reads END AS read_delta,
  CASE WHEN lag(started_at) OVER w = started_at AND lag(updates) OVER w <= updates
       THEN updates - lag(updates) OVER w ELSE updates END AS update_delta
FROM kept WINDOW w AS (PARTITION BY server_id, database_id, object_id, index_id ORDER BY captured_at)
"""

RESTORED_INDEX_AUDIT_SQL = f"""
WITH {snapshot_ctes()},
captures AS (
  SELECT *, lag(captured_at) OVER w AS previous_captured_at,
    lag(generation_at) OVER w < generation_at AND lag(database_name) OVER w = database_name AS restored
  FROM (SELECT DISTINCT server_id, database_id, captured_at, database_name, generation_at FROM snap)
  WINDOW w AS (PARTITION BY server_id, database_id ORDER BY captured_at)
),
named AS (
  SELECT DISTINCT ON (server_id, database_id, captured_at, schema_name, table_name, index_name)
    server_id, database_id, captured_at, schema_name, table_name, index_name, create_statement
  FROM snap WHERE index_name IS NOT NULL
  ORDER BY server_id, database_id, captured_at, schema_name, table_name, index_name, object_id, index_id
),
old AS (
  SELECT c.captured_at AS restored_at, c.database_name, c.previous_captured_at, c.generation_at, n.*
  FROM captures c JOIN named n ON n.server_id = c.server_id AND n.database_id = c.database_id AND n.captured_at = c.previous_captured_at
  WHERE c.restored
),
new AS (
  SELECT c.captured_at AS restored_at, c.database_name, c.previous_captured_at, c.generation_at, n.*
  FROM captures c JOIN named n ON n.server_id = c.server_id AND n.database_id = c.database_id AND n.captured_at = c.captured_at
  WHERE c.restored
),
both_sides AS (
  SELECT server_id, database_id, restored_at AS captured_at, schema_name, table_name, index_name,
    coalesce(o.database_name, n.database_name) AS database_name,
    coalesce(o.previous_captured_at, n.previous_captured_at) AS previous_captured_at,
    coalesce(o.generation_at, n.generation_at) AS generation_at,
    CASE WHEN n.captured_at IS NULL THEN 'lost' WHEN o.captured_at IS NULL THEN 'new'
         WHEN o.create_statement IS DISTINCT FROM n.create_statement THEN 'changed' ELSE 'kept' END AS outcome,
    o.create_statement AS old_statement, n.create_statement AS new_statement
  FROM old o FULL JOIN new n USING (server_id, database_id, restored_at, schema_name, table_name, index_name)
),
returned AS (
  SELECT b.server_id, b.database_id, b.captured_at, b.schema_name, b.table_name, b.index_name, min(n.captured_at) AS back_at
  FROM both_sides b JOIN named n
    ON n.server_id = b.server_id AND n.database_id = b.database_id AND n.schema_name = b.schema_name
   AND n.table_name = b.table_name AND n.index_name = b.index_name AND n.captured_at > b.captured_at
   AND n.create_statement IS NOT DISTINCT FROM b.old_statement
  WHERE b.outcome IN ('lost', 'changed') GROUP BY ALL
)
SELECT b.*, r.back_at FROM both_sides b
LEFT JOIN returned r USING (server_id, database_id, captured_at, schema_name, table_name, index_name)
"""


def without_polls(statement: str, withdrawn: str) -> str:
    """``statement`` over the capture tables less the rows that meet ``withdrawn``."""
    for table in CAPTURE_TABLE_NAMES:
        statement = statement.replace(f"FROM {table})", f"FROM {table} WHERE NOT ({withdrawn}))")
    return statement


HUB_IN_LATE_NOVEMBER = (
    "server_id = 'SQLHUB-000\\SHARED' AND captured_at >= TIMESTAMP '2026-11-15' AND captured_at < TIMESTAMP '2026-12-01'"
)
_HISTORY = f"WITH {history_ctes()} SELECT * FROM hist"

WITHDRAWN_CAPTURES_SQL = f"""
SELECT b.server_id, b.index_key, b.started_at, b.database_name, b.schema_name, b.table_name, b.index_name,
  CASE WHEN a.index_key IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
  b.index_metrics_checks AS checks_before, a.index_metrics_checks AS checks_after,
  b.user_seeks + b.user_scans + b.user_lookups AS reads_before, a.user_seeks + a.user_scans + a.user_lookups AS reads_after
FROM ({_HISTORY}) b
LEFT JOIN ({without_polls(_HISTORY, HUB_IN_LATE_NOVEMBER)}) a ON a.index_key = b.index_key AND a.started_at = b.started_at
WHERE a.index_key IS NULL OR a.index_metrics_checks < b.index_metrics_checks
"""
