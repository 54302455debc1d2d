"""Independent DuckDB statements of the index snapshot and history.

These restate, in plain SQL over the raw capture tables (registered as views
under their table names), what the Spark operators compute. Tests run both
and compare the rows. The CTE text is shared by the statements of the
reports built on snapshot or history.
"""

from __future__ import annotations

# Index types that the default selector ALL keeps.
STANDARD_TYPES_SQL = "('HEAP','CLUSTERED','NONCLUSTERED','CLUSTERED COLUMNSTORE','NONCLUSTERED COLUMNSTORE')"


def _q(x: str) -> str:
    return f"('[' || replace({x}, ']', ']]') || ']')"


def _lit(x: str) -> str:
    return f"replace({x}, '''', '''''')"


def _onoff(x: str) -> str:
    return f"(CASE WHEN {x} THEN 'ON' ELSE 'OFF' END)"


def _hundredths_mb(pages: str) -> str:
    """Hundredths of MB of a non-negative page count, rounded half up."""
    return f"((200 * ({pages}) + 128) // 256)"


def _dec(h: str) -> str:
    return f"CAST(CAST({h} AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2))"


DEDUPED_CTES = """
ip AS (SELECT DISTINCT server_id, captured_at, started_at FROM instance_polls),
dl AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM database_list),
re AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM restore_events),
ol AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM object_list),
fg AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM filegroup_list),
il AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM index_list),
icl AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM index_column_list),
pl AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM partition_list),
pp AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM partition_pages),
iuc AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM index_usage_counters)
"""

GENERATION_CTES = """
rmax AS (
  SELECT server_id, captured_at, lower(destination_database_name) AS name_lc, max(restore_date) AS restored_at
  FROM re WHERE restore_date IS NOT NULL AND destination_database_name IS NOT NULL
  GROUP BY 1, 2, 3
),
gen AS (
  SELECT d.server_id, d.captured_at, d.database_id, d.database_name,
         coalesce(r.restored_at, d.created_at) AS generation_at
  FROM dl d LEFT JOIN rmax r
    ON r.server_id = d.server_id AND r.captured_at = d.captured_at AND r.name_lc = lower(d.database_name)
)
"""

COLUMN_LIST_CTE = f"""
cl AS (
  SELECT server_id, captured_at, database_id, object_id, index_id,
    string_agg(CASE WHEN NOT is_included_column AND key_ordinal > 0
                    THEN {_q('column_name')} || CASE WHEN is_descending_key THEN ' DESC' ELSE ' ASC' END END,
               ', ' ORDER BY key_ordinal, {_q('column_name')}) AS key_columns,
    string_agg(CASE WHEN is_included_column THEN {_q('column_name')} END,
               ', ' ORDER BY index_column_id, {_q('column_name')}) AS included_columns
  FROM icl GROUP BY 1, 2, 3, 4, 5
)
"""

FIRST_PARTITION_CTE = """
fp AS (
  SELECT server_id, captured_at, database_id, object_id, index_id, data_compression, data_compression_desc
  FROM pl
  QUALIFY row_number() OVER (PARTITION BY server_id, captured_at, database_id, object_id, index_id
                             ORDER BY partition_number) = 1
)
"""

OPTIONS_SQL = f"""(CASE WHEN index_type IN ('CLUSTERED COLUMNSTORE','NONCLUSTERED COLUMNSTORE')
  THEN 'DATA_COMPRESSION = ' || data_compression_desc
       || CASE WHEN compression_delay IS NOT NULL THEN ', COMPRESSION_DELAY = ' || CAST(compression_delay AS VARCHAR) ELSE '' END
  ELSE 'PAD_INDEX = ' || {_onoff('is_padded')}
       || ', ALLOW_PAGE_LOCKS = ' || {_onoff('allow_page_locks')}
       || ', ALLOW_ROW_LOCKS = ' || {_onoff('allow_row_locks')}
       || ', STATISTICS_NORECOMPUTE = ' || {_onoff('no_recompute')}
       || ', IGNORE_DUP_KEY = ' || {_onoff('ignore_dup_key')}
       || ', '
       || CASE WHEN coalesce(data_compression, 0) <> 0 THEN 'DATA_COMPRESSION = ' || data_compression_desc || ', ' ELSE '' END
       || 'SORT_IN_TEMPDB = ON, FILLFACTOR = ' || CAST(CASE WHEN fill_factor = 0 THEN 100 ELSE fill_factor END AS VARCHAR)
  END)"""

SCRIPTABLE_SQL = """index_type NOT IN ('HEAP','XML','SPATIAL')
      AND NOT coalesce(is_hypothetical, false) AND coalesce(is_user_table, false)
      AND NOT coalesce(is_ms_shipped, true) AND table_name <> 'sysdiagrams'
      AND has_partition AND filegroup_name IS NOT NULL"""

CREATE_SQL = f"""(CASE WHEN {SCRIPTABLE_SQL}
  THEN 'IF NOT EXISTS (SELECT * FROM sys.indexes WHERE object_id = OBJECT_ID('''
       || {_lit(_q('schema_name') + " || '.' || " + _q('table_name'))}
       || ''') AND name = ''' || {_lit('index_name')} || ''') BEGIN CREATE '
       || CASE WHEN is_unique THEN 'UNIQUE ' ELSE '' END || index_type || ' INDEX ' || {_q('index_name')}
       || ' ON ' || {_q('schema_name')} || '.' || {_q('table_name')}
       || CASE WHEN index_type = 'CLUSTERED COLUMNSTORE' THEN ''
               WHEN index_type = 'NONCLUSTERED COLUMNSTORE' THEN ' (' || included_columns || ')'
               ELSE ' (' || key_columns || ')'
                    || CASE WHEN included_columns IS NOT NULL THEN ' INCLUDE (' || included_columns || ')' ELSE '' END
                    || CASE WHEN has_filter THEN ' WHERE ' || filter_definition ELSE '' END
          END
       || ' WITH (' || {OPTIONS_SQL} || ') ON ' || {_q('filegroup_name')}
       || '; PRINT ''CREATED ' || {_lit("concat_ws('.', schema_name, table_name, index_name)")} || ''' END;'
  END)"""

DROP_SQL = f"""(CASE WHEN index_id > 1 THEN 'DROP INDEX ' || {_q('index_name')} || ' ON '
  || {_q('database_name')} || '.' || {_q('schema_name')} || '.' || {_q('table_name')} END)"""


def _part(x: str) -> str:
    return f"coalesce(CAST({x} AS VARCHAR), chr(30))"


INDEX_KEY_SQL = "sha256(" + " || chr(31) || ".join([
    _part("server_id"), _part("database_id"), _part("database_name"), _part("schema_name"),
    _part("table_name"), _part("index_name"), _part("index_id"), _part("index_type"),
    "coalesce(create_statement, 'NA')", "coalesce(CAST(partition_number AS VARCHAR), '0')",
    _part("strftime(generation_at, '%Y-%m-%d %H:%M:%S.%f')"),
]) + ")"

USAGE_COLUMNS = (
    "user_seeks", "user_scans", "user_lookups", "user_updates",
    "system_seeks", "system_scans", "system_lookups", "system_updates",
)
TIME_COLUMNS = (
    "last_user_seek", "last_user_scan", "last_user_lookup", "last_user_update",
    "last_system_seek", "last_system_scan", "last_system_lookup", "last_system_update",
)


def snapshot_ctes(types_sql: str = STANDARD_TYPES_SQL, database_filter: str = "TRUE") -> str:
    """CTEs ending in ``snap``: one row per index partition per capture."""
    counters = ",\n    ".join(f"coalesce(u.{c}, 0) AS {c}" for c in USAGE_COLUMNS)
    times = ", ".join(f"u.{c}" for c in TIME_COLUMNS)
    return f"""{DEDUPED_CTES},
{GENERATION_CTES},
{COLUMN_LIST_CTE},
{FIRST_PARTITION_CTE},
sel AS (
  SELECT server_id, captured_at, database_id, database_name FROM dl
  WHERE state = 0 AND source_database_id IS NULL AND database_id > 4 AND ({database_filter})
),
base AS (
  SELECT i.*, s.database_name, g.generation_at, p.started_at, o.schema_name, o.table_name,
         o.is_user_table, o.is_ms_shipped
  FROM il i
  JOIN sel s ON s.server_id = i.server_id AND s.captured_at = i.captured_at AND s.database_id = i.database_id
  JOIN gen g ON g.server_id = i.server_id AND g.captured_at = i.captured_at AND g.database_id = i.database_id
  JOIN ip p ON p.server_id = i.server_id AND p.captured_at = i.captured_at
  JOIN ol o ON o.server_id = i.server_id AND o.captured_at = i.captured_at AND o.database_id = i.database_id
            AND o.object_id = i.object_id
  WHERE o.is_user_table AND i.index_type IN {types_sql}
),
rc AS (
  SELECT server_id, captured_at, database_id, object_id, index_id, CAST(sum(rows) AS BIGINT) AS rows
  FROM pl GROUP BY 1, 2, 3, 4, 5
),
sz AS (
  SELECT server_id, captured_at, database_id, object_id, index_id, partition_number,
    {_dec(_hundredths_mb("greatest(used_page_count - (lob_used_page_count + row_overflow_used_page_count + CASE WHEN index_id < 2 THEN in_row_data_page_count ELSE 0 END), 0)"))} AS index_size_mb
  FROM pp
),
wide AS (
  SELECT b.*, rc.rows, {counters}, {times},
         cl.key_columns, cl.included_columns,
         fp.data_compression, fp.data_compression_desc, (fp.server_id IS NOT NULL) AS has_partition,
         f.filegroup_name
  FROM base b
  LEFT JOIN rc ON rc.server_id = b.server_id AND rc.captured_at = b.captured_at AND rc.database_id = b.database_id
              AND rc.object_id = b.object_id AND rc.index_id = b.index_id
  LEFT JOIN iuc u ON u.server_id = b.server_id AND u.captured_at = b.captured_at AND u.database_id = b.database_id
              AND u.object_id = b.object_id AND u.index_id = b.index_id
  LEFT JOIN cl ON cl.server_id = b.server_id AND cl.captured_at = b.captured_at AND cl.database_id = b.database_id
              AND cl.object_id = b.object_id AND cl.index_id = b.index_id
  LEFT JOIN fp ON fp.server_id = b.server_id AND fp.captured_at = b.captured_at AND fp.database_id = b.database_id
              AND fp.object_id = b.object_id AND fp.index_id = b.index_id
  LEFT JOIN fg f ON f.server_id = b.server_id AND f.captured_at = b.captured_at AND f.database_id = b.database_id
              AND f.data_space_id = b.data_space_id
),
scripted AS (
  SELECT *, {CREATE_SQL} AS create_statement, {DROP_SQL} AS drop_statement FROM wide
),
parted AS (
  SELECT s.*, z.partition_number, coalesce(z.index_size_mb, CAST(0 AS DECIMAL(18,2))) AS index_size_mb
  FROM scripted s
  LEFT JOIN sz z ON z.server_id = s.server_id AND z.captured_at = s.captured_at AND z.database_id = s.database_id
              AND z.object_id = s.object_id AND z.index_id = s.index_id
),
snap AS (
  SELECT server_id, database_id, database_name, schema_name, table_name, index_name, index_id, index_type,
         partition_number, object_id, captured_at, started_at, generation_at, {INDEX_KEY_SQL} AS index_key,
         rows, index_size_mb, {", ".join(USAGE_COLUMNS)}, {", ".join(TIME_COLUMNS)},
         is_unique, is_unique_constraint, is_primary_key, is_disabled, is_hypothetical,
         allow_row_locks, allow_page_locks, fill_factor, has_filter, filter_definition,
         create_statement, drop_statement
  FROM parted
)"""


HISTORY_SELECT = """
hagg AS (
  SELECT index_key, started_at, CAST(count(DISTINCT captured_at) AS BIGINT) AS index_metrics_checks,
         min(captured_at) AS date_initially_checked, max(captured_at) AS date_last_checked
  FROM snap GROUP BY 1, 2
),
hlast AS (
  SELECT * FROM snap
  QUALIFY row_number() OVER (PARTITION BY index_key, started_at ORDER BY captured_at DESC) = 1
),
hist AS (
  SELECT l.server_id, l.database_id, l.database_name, l.schema_name, l.table_name, l.index_name, l.index_id,
         l.index_type, l.partition_number, l.started_at, l.generation_at, l.index_key, l.rows, l.index_size_mb,
         l.user_seeks, l.user_scans, l.user_lookups, l.user_updates, l.system_seeks, l.system_scans,
         l.system_lookups, l.system_updates, l.last_user_seek, l.last_user_scan, l.last_user_lookup,
         l.last_user_update, l.last_system_seek, l.last_system_scan, l.last_system_lookup, l.last_system_update,
         l.is_unique, l.is_unique_constraint, l.is_primary_key, l.is_disabled, l.is_hypothetical,
         l.allow_row_locks, l.allow_page_locks, l.fill_factor, l.has_filter, l.filter_definition,
         l.create_statement, l.drop_statement, a.index_metrics_checks, a.date_initially_checked,
         a.date_last_checked
  FROM hlast l JOIN hagg a ON a.index_key = l.index_key AND a.started_at = l.started_at
)"""


def history_ctes(types_sql: str = STANDARD_TYPES_SQL, database_filter: str = "TRUE") -> str:
    """CTEs ending in ``hist``: index history over every capture."""
    return snapshot_ctes(types_sql, database_filter) + "," + HISTORY_SELECT


INDEX_SNAPSHOT_SQL = "WITH " + snapshot_ctes() + " SELECT * FROM snap"

INDEX_IDENTITY_SQL = (
    "WITH " + snapshot_ctes()
    + " SELECT server_id, captured_at, database_id, object_id, index_id, partition_number, index_key FROM snap"
)

INDEX_HISTORY_SQL = "WITH " + history_ctes() + " SELECT * FROM hist"

INDEX_HISTORY_ONE_DATABASE_SQL = "WITH " + history_ctes(database_filter="database_name = 'Sales'") + " SELECT * FROM hist"


CAPTURE_TABLE_NAMES = (
    "instance_polls", "database_list", "restore_events", "object_list", "filegroup_list", "index_list",
    "index_column_list", "partition_list", "partition_pages", "index_usage_counters",
)


def history_as_of_sql(days_before_latest: int = 14) -> str:
    """History known at a moment ``days_before_latest`` days before the latest instance poll:
    only rows captured and landed by then."""
    body = history_ctes()
    known = "captured_at <= (SELECT t FROM cut) AND landed_at <= (SELECT t FROM cut)"
    for table in CAPTURE_TABLE_NAMES:
        body = body.replace(f"FROM {table})", f"FROM {table} WHERE {known})")
    cut = f"cut AS (SELECT max(captured_at) - INTERVAL {days_before_latest} DAY AS t FROM instance_polls)"
    return f"WITH {cut}, {body} SELECT * FROM hist"


INDEX_HISTORY_AS_OF_SQL = history_as_of_sql()
