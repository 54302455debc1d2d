"""Plain-SQL statements (DuckDB) of the file operators, for comparison tests.

Space values are computed in integer hundredths (``HUGEINT``) and rounded
half away from zero, as the Spark operators do.
"""

from __future__ import annotations


def _half_up(num: str, den: str) -> str:
    """``num / den`` rounded half away from zero, for a positive ``den``, as an integer."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return f"(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})))"


def _trunc_div(num: str, den: int) -> str:
    return f"(sign({num}) * (abs(CAST({num} AS HUGEINT)) // {den}))"


def _dec(h: str) -> str:
    return f"CAST(CAST({h} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"


SIZE_H = _half_up("size_pages * 100", "128")
USED_H = _half_up("used_pages * 100", "128")
FREE_PAGES = "(size_pages - used_pages)"

SPACE_COLUMNS = f"""
  {_dec(SIZE_H)} AS current_size_mb,
  {_dec(USED_H)} AS space_used_mb,
  CASE WHEN {SIZE_H} > 0 THEN {_dec(_half_up(f"{USED_H} * 10000", SIZE_H))} END AS percent_used,
  {_dec(_half_up(f"{FREE_PAGES} * 100", "128"))} AS free_space_mb,
  CASE WHEN size_pages > 0 THEN {_dec(_half_up(f"{FREE_PAGES} * 10000", "size_pages"))} END AS percent_free"""

AUTOGROWTH_SQL = f"""('By ' || CASE WHEN is_percent_growth THEN CAST(growth AS VARCHAR) || '%'
    ELSE CAST({_trunc_div("growth", 128)} AS VARCHAR) || ' MB' END
  || ' -' || CASE WHEN max_size = 0 THEN 'DISABLED' WHEN max_size = -1 THEN ' Unrestricted'
    ELSE ' Restricted to ' || CAST({_trunc_div("max_size", 131072)} AS VARCHAR) || ' GB' END)"""

FILE_CTES = f"""
fs AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM database_file_stats),
mp AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM master_file_paths),
sel AS (
  SELECT DISTINCT server_id, captured_at, database_id, database_name FROM database_list
  WHERE state = 0 AND source_database_id IS NULL
),
fh AS (
  SELECT f.server_id, f.database_id, s.database_name, f.file_id, f.file_name, f.file_type,
    m.physical_name AS file_location, f.current_state, f.is_read_only, {SPACE_COLUMNS},
    {AUTOGROWTH_SQL} AS auto_growth, f.captured_at
  FROM fs f
  JOIN sel s ON s.server_id = f.server_id AND s.captured_at = f.captured_at AND s.database_id = f.database_id
  JOIN mp m ON m.server_id = f.server_id AND m.captured_at = f.captured_at AND m.database_id = f.database_id
    AND m.file_id = f.file_id
),
as_of AS (SELECT max(captured_at) AS t FROM instance_polls),
latest AS (SELECT * FROM fh QUALIFY row_number() OVER (PARTITION BY server_id, database_id, file_id ORDER BY captured_at DESC) = 1),
growth AS (
  SELECT server_id, database_id, file_id, captured_at, previous_captured_at, current_size_mb,
    CAST(current_size_mb - prev_size AS DECIMAL(18,2)) AS size_change_mb,
    CAST(space_used_mb - prev_used AS DECIMAL(18,2)) AS used_change_mb,
    current_size_mb > prev_size AS grew
  FROM (
    SELECT *, lag(captured_at) OVER w AS previous_captured_at, lag(current_size_mb) OVER w AS prev_size,
      lag(space_used_mb) OVER w AS prev_used
    FROM fh WINDOW w AS (PARTITION BY server_id, database_id, file_id ORDER BY captured_at)
  ) WHERE previous_captured_at IS NOT NULL
),
dbspace AS (
  SELECT server_id, database_id, captured_at, max(database_name) AS database_name,
    CAST(coalesce(sum(CASE WHEN file_type = 'ROWS' THEN current_size_mb END), 0) AS DECIMAL(18,2)) AS data_size_mb,
    CAST(coalesce(sum(CASE WHEN file_type = 'ROWS' THEN space_used_mb END), 0) AS DECIMAL(18,2)) AS data_used_mb,
    CAST(coalesce(sum(CASE WHEN file_type = 'LOG' THEN current_size_mb END), 0) AS DECIMAL(18,2)) AS log_size_mb,
    CAST(coalesce(sum(CASE WHEN file_type = 'LOG' THEN space_used_mb END), 0) AS DECIMAL(18,2)) AS log_used_mb,
    CAST(count(CASE WHEN file_type IN ('ROWS', 'LOG') AND space_used_mb IS NULL THEN 1 END) AS BIGINT)
      AS files_without_used
  FROM fh GROUP BY 1, 2, 3
)
"""

FILE_SPACE_SQL = f"""
SELECT DISTINCT server_id, captured_at, database_id, file_id, {SPACE_COLUMNS}
FROM database_file_stats
"""

FILE_AUTOGROWTH_SQL = f"""
SELECT DISTINCT server_id, captured_at, database_id, file_id, {AUTOGROWTH_SQL} AS auto_growth
FROM database_file_stats
"""

FILE_HISTORY_SQL = f"WITH {FILE_CTES} SELECT * FROM fh"

FILE_HISTORY_MASTER_SQL = f"WITH {FILE_CTES} SELECT * FROM fh WHERE database_name = 'master'"

CURRENT_FILE_SIZES_SQL = f"""
WITH {FILE_CTES}
SELECT server_id, database_id, file_id, database_name, file_name, file_type,
  CAST(current_size_mb AS VARCHAR) || ' MB' AS current_size, CAST(space_used_mb AS VARCHAR) || ' MB' AS space_used,
  CAST(percent_used AS VARCHAR) || '%' AS percent_used, CAST(free_space_mb AS VARCHAR) || ' MB' AS free_space,
  CAST(percent_free AS VARCHAR) || '%' AS percent_free, auto_growth, captured_at
FROM latest
"""

FILE_GROWTH_SQL = f"WITH {FILE_CTES} SELECT * FROM growth"

LOW_FREE_SPACE_FILES_SQL = f"""
WITH {FILE_CTES}
SELECT server_id, database_id, file_id, database_name, file_name, file_type, percent_free, free_space_mb,
  auto_growth, captured_at
FROM latest WHERE percent_free < 10
"""


def _forecast(points: str, keys: str) -> str:
    return f"""
pts AS ({points}),
agg AS (
  SELECT {keys}, CAST(count(*) AS BIGINT) AS points, regr_slope(y, x) AS s, arg_max(free_mb, x) AS latest_free_mb,
    min(x) AS xmin, max(x) AS xmax
  FROM pts GROUP BY ALL
)
SELECT {keys}, points, CASE WHEN points >= 2 AND xmax > xmin THEN s END AS slope_mb_per_day, latest_free_mb,
  CASE WHEN points >= 2 AND xmax > xmin AND s > 0 THEN CAST(latest_free_mb AS DOUBLE) / s END AS days_to_full
FROM agg"""


_X = "(epoch_us(captured_at) - epoch_us((SELECT t FROM as_of))) / 86400000000.0"
_WINDOW = "captured_at > (SELECT t FROM as_of) - INTERVAL 30 DAY AND captured_at <= (SELECT t FROM as_of)"

FILE_CAPACITY_FORECAST_SQL = f"""
WITH {FILE_CTES}, {_forecast(
    f"SELECT server_id, database_id, file_id, {_X} AS x, CAST(space_used_mb AS DOUBLE) AS y, "
    f"free_space_mb AS free_mb FROM fh WHERE {_WINDOW} AND space_used_mb IS NOT NULL",
    "server_id, database_id, file_id",
)}
"""

DATABASE_SPACE_HISTORY_SQL = f"WITH {FILE_CTES} SELECT * FROM dbspace"

DATABASE_CAPACITY_FORECAST_SQL = f"""
WITH {FILE_CTES}, {_forecast(
    f"SELECT server_id, database_id, {_X} AS x, CAST(data_used_mb AS DOUBLE) AS y, "
    f"CAST(data_size_mb - data_used_mb AS DECIMAL(18,2)) AS free_mb FROM dbspace "
    f"WHERE {_WINDOW} AND files_without_used = 0",
    "server_id, database_id",
)}
"""

VOLUME_SPACE_SUMMARY_SQL = f"""
WITH {FILE_CTES},
last AS (SELECT server_id, max(captured_at) AS captured_at FROM fh GROUP BY 1),
r AS (
  SELECT f.*, CASE
      WHEN regexp_matches(file_location, '^[A-Za-z]:') THEN upper(substr(file_location, 1, 2))
      WHEN regexp_matches(file_location, '^\\\\\\\\[^\\\\]+\\\\[^\\\\]+')
        THEN regexp_extract(file_location, '^(\\\\\\\\[^\\\\]+\\\\[^\\\\]+)', 1)
      WHEN starts_with(file_location, '/') THEN regexp_extract(file_location, '^(/[^/]*)', 1)
    END AS volume
  FROM fh f JOIN last l ON l.server_id = f.server_id AND l.captured_at = f.captured_at
)
SELECT server_id, volume, CAST(count(*) AS BIGINT) AS files,
  CAST(coalesce(sum(current_size_mb), 0) AS DECIMAL(18,2)) AS size_mb,
  CAST(coalesce(sum(space_used_mb), 0) AS DECIMAL(18,2)) AS used_mb
FROM r GROUP BY 1, 2
"""

AUTOGROWTH_SETTING_CHANGES_SQL = f"""
WITH {FILE_CTES},
l AS (
  SELECT server_id, database_id, file_id, captured_at, lag(captured_at) OVER w AS previous_captured_at,
    lag(auto_growth) OVER w AS old_auto_growth, auto_growth AS new_auto_growth
  FROM fh WINDOW w AS (PARTITION BY server_id, database_id, file_id ORDER BY captured_at)
)
SELECT * FROM l WHERE previous_captured_at IS NOT NULL AND old_auto_growth IS DISTINCT FROM new_auto_growth
"""

AUTOGROWTH_EVENTS_SQL = f"""
WITH {FILE_CTES}
SELECT server_id, database_id, file_id, CAST(count(*) AS BIGINT) AS growth_events,
  CAST(sum(size_change_mb) AS DECIMAL(18,2)) AS grown_mb, min(captured_at) AS first_growth_at,
  max(captured_at) AS last_growth_at
FROM growth
WHERE grew AND captured_at >= (SELECT t FROM as_of) - INTERVAL 30 DAY AND captured_at <= (SELECT t FROM as_of)
GROUP BY 1, 2, 3
"""

FILE_PATH_MISMATCHES_SQL = f"""
WITH {FILE_CTES},
last AS (SELECT server_id, max(captured_at) AS captured_at FROM fs GROUP BY 1)
SELECT f.server_id, f.database_id, f.file_id, f.captured_at, f.physical_name AS reported_path,
  m.physical_name AS local_path
FROM fs f JOIN last l ON l.server_id = f.server_id AND l.captured_at = f.captured_at
JOIN mp m ON m.server_id = f.server_id AND m.captured_at = f.captured_at AND m.database_id = f.database_id
  AND m.file_id = f.file_id
WHERE f.physical_name <> m.physical_name
"""

LOW_FREE_SPACE_ALERTS_SQL = f"""
WITH {FILE_CTES},
l AS (
  SELECT *, lag(percent_free) OVER (PARTITION BY server_id, database_id, file_id ORDER BY captured_at) AS prev
  FROM fh
)
SELECT server_id, database_id, file_id, captured_at, database_name, file_name, percent_free, auto_growth
FROM l WHERE percent_free < 10 AND (prev IS NULL OR prev >= 10)
"""
