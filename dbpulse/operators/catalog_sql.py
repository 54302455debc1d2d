"""Plain-SQL statements (DuckDB) of the catalog-level operators, for comparison tests.

Tables are registered as views under their export names.
"""

from __future__ import annotations

from dbpulse.operators.snapshot_sql import (
    COLUMN_LIST_CTE,
    CREATE_SQL,
    DEDUPED_CTES,
    FIRST_PARTITION_CTE,
    GENERATION_CTES,
    OPTIONS_SQL,
    SCRIPTABLE_SQL,
    TIME_COLUMNS,
    USAGE_COLUMNS,
    _dec,
    _hundredths_mb,
    _q,
)

SELECT_DATABASES_SQL = """
SELECT DISTINCT server_id, captured_at, database_id, database_name FROM database_list
WHERE state = 0 AND source_database_id IS NULL AND database_id > 4
"""

INDEX_ROW_COUNTS_SQL = f"""
WITH {DEDUPED_CTES}
SELECT server_id, captured_at, database_id, object_id, index_id, CAST(sum(rows) AS BIGINT) AS rows
FROM pl GROUP BY 1, 2, 3, 4, 5
"""

INDEX_SIZES_SQL = f"""
WITH {DEDUPED_CTES}
SELECT server_id, captured_at, database_id, object_id, index_id, partition_number,
  {_dec(_hundredths_mb("greatest(used_page_count - (lob_used_page_count + row_overflow_used_page_count + CASE WHEN index_id < 2 THEN in_row_data_page_count ELSE 0 END), 0)"))} AS index_size_mb
FROM pp
"""

INDEX_USAGE_SQL = f"""
WITH {DEDUPED_CTES}
SELECT i.server_id, i.captured_at, i.database_id, i.object_id, i.index_id,
  {", ".join(f"coalesce(u.{c}, 0) AS {c}" for c in USAGE_COLUMNS)},
  {", ".join(f"u.{c}" for c in TIME_COLUMNS)}
FROM (SELECT DISTINCT server_id, captured_at, database_id, object_id, index_id FROM il) i
LEFT JOIN iuc u ON u.server_id = i.server_id AND u.captured_at = i.captured_at
  AND u.database_id = i.database_id AND u.object_id = i.object_id AND u.index_id = i.index_id
"""

DATABASE_GENERATIONS_SQL = f"""
WITH {DEDUPED_CTES}, {GENERATION_CTES}
SELECT server_id, captured_at, database_id, database_name, generation_at FROM gen
"""

INDEX_COLUMN_LISTS_SQL = f"""
WITH {DEDUPED_CTES}, {COLUMN_LIST_CTE}
SELECT * FROM cl
"""

INDEX_OPTIONS_SQL = f"""
WITH {DEDUPED_CTES}
SELECT i.server_id, i.captured_at, i.database_id, i.object_id, i.index_id, p.partition_number,
  {OPTIONS_SQL} AS index_options
FROM il i JOIN pl p ON p.server_id = i.server_id AND p.captured_at = i.captured_at
  AND p.database_id = i.database_id AND p.object_id = i.object_id AND p.index_id = i.index_id
WHERE i.index_type <> 'HEAP'
"""

INDEX_CREATE_SCRIPTS_SQL = f"""
WITH {DEDUPED_CTES}, {COLUMN_LIST_CTE}, {FIRST_PARTITION_CTE},
wide AS (
  SELECT i.*, o.schema_name, o.table_name, o.is_user_table, o.is_ms_shipped,
    cl.key_columns, cl.included_columns, fp.data_compression, fp.data_compression_desc,
    (fp.server_id IS NOT NULL) AS has_partition, f.filegroup_name
  FROM il i
  JOIN ol o ON o.server_id = i.server_id AND o.captured_at = i.captured_at AND o.database_id = i.database_id
    AND o.object_id = i.object_id
  LEFT JOIN cl ON cl.server_id = i.server_id AND cl.captured_at = i.captured_at AND cl.database_id = i.database_id
    AND cl.object_id = i.object_id AND cl.index_id = i.index_id
  LEFT JOIN fp ON fp.server_id = i.server_id AND fp.captured_at = i.captured_at AND fp.database_id = i.database_id
    AND fp.object_id = i.object_id AND fp.index_id = i.index_id
  LEFT JOIN fg f ON f.server_id = i.server_id AND f.captured_at = i.captured_at AND f.database_id = i.database_id
    AND f.data_space_id = i.data_space_id
)
SELECT server_id, captured_at, database_id, object_id, index_id, {CREATE_SQL} AS create_statement FROM wide WHERE {SCRIPTABLE_SQL}
"""

INDEX_DROP_SCRIPTS_SQL = f"""
WITH {DEDUPED_CTES}
SELECT i.server_id, i.captured_at, i.database_id, i.object_id, i.index_id,
  'DROP INDEX ' || {_q('i.index_name')} || ' ON ' || {_q('d.database_name')} || '.' || {_q('o.schema_name')}
    || '.' || {_q('o.table_name')} AS drop_statement
FROM il i
JOIN ol o ON o.server_id = i.server_id AND o.captured_at = i.captured_at AND o.database_id = i.database_id
  AND o.object_id = i.object_id
LEFT JOIN dl d ON d.server_id = i.server_id AND d.captured_at = i.captured_at AND d.database_id = i.database_id
WHERE i.index_id > 1
"""
