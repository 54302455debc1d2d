"""Plain-SQL statement (DuckDB) of the per-table landing counts, for comparison tests."""

from __future__ import annotations

from dbpulse.schemas import CAPTURE_TABLES, FILLED, KEYS


def _table_counts(table: str) -> str:
    columns = ", ".join(f.name for f in CAPTURE_TABLES[table].fields)
    keys = ", ".join(KEYS[table])
    missing = " OR ".join(f"{c} IS NULL" for c in FILLED[table])
    return f"""SELECT '{table}' AS table_name, CAST(sum(copies) AS BIGINT) AS rows_read,
  CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_kept,
  CAST(coalesce(sum(copies - 1) FILTER (WHERE NOT bad), 0) AS BIGINT) AS rows_repeated,
  CAST(coalesce(sum(copies) FILTER (WHERE bad), 0) AS BIGINT) AS rows_quarantined
FROM (
  SELECT *, ({missing}) OR count(*) OVER (PARTITION BY {keys}) > 1 AS bad
  FROM (SELECT {columns}, count(*) AS copies FROM {table} GROUP BY ALL)
)"""


INGEST_CAPTURE_EXPORTS_SQL = "\nUNION ALL\n".join(_table_counts(t) for t in CAPTURE_TABLES)
