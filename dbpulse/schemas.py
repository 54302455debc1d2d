"""Declared schemas of the capture exports and of the stored histories.

Every capture table starts with ``server_id``, ``captured_at`` and
``landed_at``. Each table also declares the columns that identify one row of a
poll (``KEYS``; rows equal on them are copies) and the columns that must never
be null (``FILLED``). Readers apply these schemas instead of inferring them, so
a drifted export fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()
_D2 = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_HEAD = (("server_id", _S), ("captured_at", _TS), ("landed_at", _TS))

USAGE_COUNTERS = (
    "user_seeks", "user_scans", "user_lookups", "user_updates",
    "system_seeks", "system_scans", "system_lookups", "system_updates",
)
LAST_USE_TIMES = (
    "last_user_seek", "last_user_scan", "last_user_lookup", "last_user_update",
    "last_system_seek", "last_system_scan", "last_system_lookup", "last_system_update",
)
INDEX_FLAGS = (
    "is_unique", "is_unique_constraint", "is_primary_key", "is_disabled", "is_hypothetical",
    "is_padded", "ignore_dup_key", "allow_row_locks", "allow_page_locks", "has_filter",
)

CAPTURE_TABLES: dict[str, T.StructType] = {
    "instance_polls": _struct(*_HEAD, ("started_at", _TS)),
    "database_list": _struct(
        *_HEAD, ("database_id", _I), ("database_name", _S), ("state", _I),
        ("source_database_id", _I), ("created_at", _TS),
    ),
    "restore_events": _struct(
        *_HEAD, ("restore_history_id", _L), ("destination_database_name", _S), ("restore_date", _TS),
    ),
    "object_list": _struct(
        *_HEAD, ("database_id", _I), ("object_id", _I), ("schema_id", _I), ("schema_name", _S),
        ("table_name", _S), ("is_user_table", _B), ("is_ms_shipped", _B),
    ),
    "filegroup_list": _struct(*_HEAD, ("database_id", _I), ("data_space_id", _I), ("filegroup_name", _S)),
    "index_list": _struct(
        *_HEAD, ("database_id", _I), ("object_id", _I), ("index_id", _I), ("index_name", _S),
        ("index_type", _S), ("data_space_id", _I), ("fill_factor", _I), ("filter_definition", _S),
        ("compression_delay", _I), ("no_recompute", _B),
        *((f, _B) for f in INDEX_FLAGS),
    ),
    "index_column_list": _struct(
        *_HEAD, ("database_id", _I), ("object_id", _I), ("index_id", _I), ("index_column_id", _I),
        ("column_id", _I), ("column_name", _S), ("key_ordinal", _I), ("is_descending_key", _B),
        ("is_included_column", _B),
    ),
    "partition_list": _struct(
        *_HEAD, ("database_id", _I), ("object_id", _I), ("index_id", _I), ("partition_number", _I),
        ("rows", _L), ("data_compression", _I), ("data_compression_desc", _S),
    ),
    "partition_pages": _struct(
        *_HEAD, ("database_id", _I), ("object_id", _I), ("index_id", _I), ("partition_number", _I),
        ("used_page_count", _L), ("in_row_data_page_count", _L), ("lob_used_page_count", _L),
        ("row_overflow_used_page_count", _L),
    ),
    "index_usage_counters": _struct(
        *_HEAD, ("database_id", _I), ("object_id", _I), ("index_id", _I),
        *((c, _L) for c in USAGE_COUNTERS), *((c, _TS) for c in LAST_USE_TIMES),
    ),
    "database_file_stats": _struct(
        *_HEAD, ("database_id", _I), ("file_id", _I), ("file_name", _S), ("file_type", _S),
        ("physical_name", _S), ("current_state", _S), ("is_read_only", _B), ("size_pages", _L),
        ("used_pages", _L), ("is_percent_growth", _B), ("growth", _L), ("max_size", _L),
    ),
    "master_file_paths": _struct(
        *_HEAD, ("database_id", _I), ("file_id", _I), ("physical_name", _S),
    ),
}

# Tables beside the twelve that every poll exports: where backups came from, storage
# volumes, and the history that servers kept by themselves.
SIDE_TABLES: dict[str, T.StructType] = {
    "restore_sources": _struct(
        *_HEAD, ("restore_history_id", _L), ("source_server_name", _S), ("source_database_name", _S),
        ("backup_path", _S), ("backup_finished_at", _TS),
    ),
    "volume_stats": _struct(*_HEAD, ("volume_mount_point", _S), ("total_bytes", _L), ("available_bytes", _L)),
    "stored_index_metrics": _struct(
        *_HEAD, ("history_id", _L), ("database_id", _I), ("database_name", _S), ("schema_name", _S),
        ("table_name", _S), ("index_name", _S), ("index_id", _I), ("index_type", _S), ("partition_number", _I),
        ("started_at", _TS), *((c, _L) for c in USAGE_COUNTERS[:4]), ("index_metrics_checks", _L),
        ("date_initially_checked", _TS), ("date_last_checked", _TS),
    ),
}
READABLE_TABLES = CAPTURE_TABLES | SIDE_TABLES

_POLL = ("server_id", "captured_at")

# Columns that identify one row within a poll of each table.
KEYS: dict[str, tuple[str, ...]] = {
    "instance_polls": _POLL,
    "database_list": (*_POLL, "database_id"),
    "restore_events": (*_POLL, "restore_history_id"),
    "object_list": (*_POLL, "database_id", "object_id"),
    "filegroup_list": (*_POLL, "database_id", "data_space_id"),
    "index_list": (*_POLL, "database_id", "object_id", "index_id"),
    "index_column_list": (*_POLL, "database_id", "object_id", "index_id", "index_column_id"),
    "partition_list": (*_POLL, "database_id", "object_id", "index_id", "partition_number"),
    "partition_pages": (*_POLL, "database_id", "object_id", "index_id", "partition_number"),
    "index_usage_counters": (*_POLL, "database_id", "object_id", "index_id"),
    "database_file_stats": (*_POLL, "database_id", "file_id"),
    "master_file_paths": (*_POLL, "database_id", "file_id"),
    "restore_sources": (*_POLL, "restore_history_id"),
    "volume_stats": (*_POLL, "volume_mount_point"),
    "stored_index_metrics": (*_POLL, "history_id"),
}

# Columns each export promises never to leave null.
FILLED: dict[str, tuple[str, ...]] = {
    "instance_polls": ("server_id", "captured_at", "landed_at", "started_at"),
    "database_list": (
        "server_id", "captured_at", "landed_at", "database_id", "database_name", "state", "created_at",
    ),
    "restore_events": ("server_id", "captured_at", "landed_at", "restore_history_id"),
    "object_list": (
        "server_id", "captured_at", "landed_at", "database_id", "object_id", "schema_id",
        "schema_name", "table_name", "is_user_table", "is_ms_shipped",
    ),
    "filegroup_list": ("server_id", "captured_at", "landed_at", "database_id", "data_space_id", "filegroup_name"),
    "index_list": (
        "server_id", "captured_at", "landed_at", "database_id", "object_id", "index_id",
        "index_type", "data_space_id", "fill_factor",
    ),
    "index_column_list": (
        "server_id", "captured_at", "landed_at", "database_id", "object_id", "index_id",
        "index_column_id", "column_id", "column_name", "key_ordinal", "is_descending_key",
        "is_included_column",
    ),
    "partition_list": (
        "server_id", "captured_at", "landed_at", "database_id", "object_id", "index_id",
        "partition_number", "rows",
    ),
    "partition_pages": (
        "server_id", "captured_at", "landed_at", "database_id", "object_id", "index_id",
        "partition_number", "used_page_count", "in_row_data_page_count", "lob_used_page_count",
        "row_overflow_used_page_count",
    ),
    "index_usage_counters": (
        "server_id", "captured_at", "landed_at", "database_id", "object_id", "index_id",
        *USAGE_COUNTERS,
    ),
    "database_file_stats": (
        "server_id", "captured_at", "landed_at", "database_id", "file_id", "file_name",
        "physical_name", "is_read_only", "size_pages", "is_percent_growth", "growth", "max_size",
    ),
    "master_file_paths": ("server_id", "captured_at", "landed_at", "database_id", "file_id", "physical_name"),
}

INDEX_TABLES = (
    "instance_polls", "database_list", "restore_events", "object_list", "filegroup_list",
    "index_list", "index_column_list", "partition_list", "partition_pages", "index_usage_counters",
)
FILE_TABLES = ("database_list", "database_file_stats", "master_file_paths")

# Key of one history row: an index identity in one server epoch.
IDENTITY_COLUMNS = (
    "server_id", "database_id", "database_name", "schema_name", "table_name", "index_name",
    "index_id", "index_type", "partition_number", "generation_at", "create_statement",
)

# Values a snapshot row carries besides its names: gauges, usage and properties.
SNAPSHOT_VALUES = (
    "rows", "index_size_mb", *USAGE_COUNTERS, *LAST_USE_TIMES,
    "is_unique", "is_unique_constraint", "is_primary_key", "is_disabled", "is_hypothetical",
    "allow_row_locks", "allow_page_locks", "fill_factor", "has_filter", "filter_definition",
    "create_statement", "drop_statement",
)

INDEX_SNAPSHOT_COLUMNS = (
    "server_id", "database_id", "database_name", "schema_name", "table_name", "index_name",
    "index_id", "index_type", "partition_number", "object_id", "captured_at", "started_at",
    "generation_at", "index_key", "rows", "index_size_mb", *USAGE_COUNTERS, *LAST_USE_TIMES,
    "is_unique", "is_unique_constraint", "is_primary_key", "is_disabled", "is_hypothetical",
    "allow_row_locks", "allow_page_locks", "fill_factor", "has_filter", "filter_definition",
    "create_statement", "drop_statement",
)

INDEX_HISTORY_COLUMNS = (
    "server_id", "database_id", "database_name", "schema_name", "table_name", "index_name",
    "index_id", "index_type", "partition_number", "started_at", "generation_at", "index_key",
    "rows", "index_size_mb", *USAGE_COUNTERS, *LAST_USE_TIMES,
    "is_unique", "is_unique_constraint", "is_primary_key", "is_disabled", "is_hypothetical",
    "allow_row_locks", "allow_page_locks", "fill_factor", "has_filter", "filter_definition",
    "create_statement", "drop_statement", "index_metrics_checks", "date_initially_checked",
    "date_last_checked",
)

FILE_HISTORY_COLUMNS = (
    "server_id", "database_id", "database_name", "file_id", "file_name", "file_type",
    "file_location", "current_state", "is_read_only", "current_size_mb", "space_used_mb",
    "percent_used", "free_space_mb", "percent_free", "auto_growth", "captured_at",
)

FILE_HISTORY_SCHEMA = _struct(
    ("server_id", _S), ("database_id", _I), ("database_name", _S), ("file_id", _I),
    ("file_name", _S), ("file_type", _S), ("file_location", _S), ("current_state", _S),
    ("is_read_only", _B), ("current_size_mb", _D2), ("space_used_mb", _D2), ("percent_used", _D2),
    ("free_space_mb", _D2), ("percent_free", _D2), ("auto_growth", _S), ("captured_at", _TS),
)
