"""Schemas of the stored index snapshot log."""

from __future__ import annotations

from pyspark.sql import types as T

from dbpulse.schemas import INDEX_SNAPSHOT_COLUMNS, LAST_USE_TIMES, USAGE_COUNTERS

_TYPES: dict[str, T.DataType] = {
    "server_id": T.StringType(),
    "database_id": T.IntegerType(),
    "database_name": T.StringType(),
    "schema_name": T.StringType(),
    "table_name": T.StringType(),
    "index_name": T.StringType(),
    "index_id": T.IntegerType(),
    "index_type": T.StringType(),
    "partition_number": T.IntegerType(),
    "object_id": T.IntegerType(),
    "captured_at": T.TimestampNTZType(),
    "started_at": T.TimestampNTZType(),
    "generation_at": T.TimestampNTZType(),
    "index_key": T.StringType(),
    "rows": T.LongType(),
    "index_size_mb": T.DecimalType(18, 2),
    **{c: T.LongType() for c in USAGE_COUNTERS},
    **{c: T.TimestampNTZType() for c in LAST_USE_TIMES},
    **{c: T.BooleanType() for c in (
        "is_unique", "is_unique_constraint", "is_primary_key", "is_disabled", "is_hypothetical",
        "allow_row_locks", "allow_page_locks", "has_filter",
    )},
    "fill_factor": T.IntegerType(),
    "filter_definition": T.StringType(),
    "create_statement": T.StringType(),
    "drop_statement": T.StringType(),
}

INDEX_SNAPSHOT_SCHEMA = T.StructType([T.StructField(c, _TYPES[c], True) for c in INDEX_SNAPSHOT_COLUMNS])
