"""Plain-SQL statements (DuckDB) of the definition checks, for comparison tests.

The overlap check here is the direct pairwise comparison within each table,
which is what the Spark operator's prefix join must reproduce.
"""

from __future__ import annotations

from dbpulse.operators.snapshot_sql import snapshot_ctes

LATEST_CTES = snapshot_ctes() + """,
last AS (SELECT server_id, database_id, max(captured_at) AS captured_at FROM snap GROUP BY 1, 2),
li AS (
  SELECT s.server_id, s.captured_at, s.database_id, s.object_id, s.index_id,
    max(database_name) AS database_name, max(schema_name) AS schema_name, max(table_name) AS table_name,
    max(index_name) AS index_name, max(index_type) AS index_type, bool_or(is_disabled) AS is_disabled,
    bool_or(is_hypothetical) AS is_hypothetical, bool_or(has_filter) AS has_filter,
    max(filter_definition) AS filter_definition, max(create_statement) AS create_statement,
    max(drop_statement) AS drop_statement, CAST(sum(index_size_mb) AS DECIMAL(18,2)) AS index_size_mb
  FROM snap s JOIN last l ON l.server_id = s.server_id AND l.database_id = s.database_id
    AND l.captured_at = s.captured_at
  GROUP BY 1, 2, 3, 4, 5
),
trees AS (
  SELECT li.*, cl.key_columns, cl.included_columns FROM li
  LEFT JOIN cl ON cl.server_id = li.server_id AND cl.captured_at = li.captured_at
    AND cl.database_id = li.database_id AND cl.object_id = li.object_id AND cl.index_id = li.index_id
  WHERE index_type IN ('NONCLUSTERED', 'CLUSTERED') AND is_disabled = false AND is_hypothetical = false
)
"""

DUPLICATE_INDEXES_SQL = f"""
WITH {LATEST_CTES},
d AS (
  SELECT *, min(index_id) OVER (PARTITION BY server_id, captured_at, database_id, object_id, key_columns,
    included_columns, filter_definition) AS duplicate_of_index_id
  FROM trees
)
SELECT server_id, database_name, schema_name, table_name, index_id, index_name, duplicate_of_index_id,
  key_columns, index_size_mb
FROM d WHERE index_id > duplicate_of_index_id
"""

OVERLAPPING_INDEXES_SQL = f"""
WITH {LATEST_CTES},
u AS (SELECT * FROM trees WHERE NOT coalesce(has_filter, false) AND key_columns IS NOT NULL)
SELECT a.server_id, a.database_name, a.schema_name, a.table_name, a.index_id, a.index_name,
  b.index_id AS covering_index_id, b.index_name AS covering_index_name
FROM u a JOIN u b ON a.server_id = b.server_id AND a.captured_at = b.captured_at
  AND a.database_id = b.database_id AND a.object_id = b.object_id AND a.index_id <> b.index_id
WHERE a.index_type = 'NONCLUSTERED' AND starts_with(b.key_columns, a.key_columns || ', ')
"""

EXPORT_INDEX_SCRIPTS_SQL = f"""
WITH {LATEST_CTES}
SELECT server_id, database_name, schema_name, table_name, index_name, index_id, index_type, create_statement,
  drop_statement
FROM li
"""
