"""Index identity: one key per definition of one index partition in one database generation.

The key is the lower-case hex SHA-256 of the UTF-8 text formed by joining,
with character 31 (unit separator), server, database id and name, schema,
table, index name, index id, index type, CREATE script (``NA`` when none),
partition number (``0`` when none) and generation time to microseconds. Any
other null part is character 30. The separator keeps ``ab``+``c`` apart from
``a``+``bc``; the script makes a redefinition start a new identity, and the
generation makes a restore start one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SEPARATOR = "\x1f"
NULL_MARK = "\x1e"


def _part(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(NULL_MARK))


def _with_micros(ts: Column) -> Column:
    """A time as text with six decimals; the plain cast drops trailing zeros."""
    text = ts.cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def index_key(
    server_id: Column,
    database_id: Column,
    database_name: Column,
    schema_name: Column,
    table_name: Column,
    index_name: Column,
    index_id: Column,
    index_type: Column,
    create_statement: Column,
    partition_number: Column,
    generation_at: Column,
) -> Column:
    parts = [
        _part(server_id),
        _part(database_id),
        _part(database_name),
        _part(schema_name),
        _part(table_name),
        _part(index_name),
        _part(index_id),
        _part(index_type),
        F.coalesce(create_statement, F.lit("NA")),
        F.coalesce(partition_number.cast("string"), F.lit("0")),
        _part(_with_micros(generation_at)),
    ]
    return F.sha2(F.concat_ws(UNIT_SEPARATOR, *parts), 256)


def index_key_of_columns() -> Column:
    """``index_key`` over the standard snapshot column names."""
    return index_key(*(F.col(n) for n in (
        "server_id", "database_id", "database_name", "schema_name", "table_name", "index_name",
        "index_id", "index_type", "create_statement", "partition_number", "generation_at",
    )))
