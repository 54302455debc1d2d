"""Index snapshot: the unit that index history folds.

One row per index partition per capture of the selected databases, with
names, row count, size, usage, properties, scripts, epoch (the server's
start time), database generation and identity key. It is one declarative
plan over every server and capture:

* index rows are filtered by type (pushed to the scan) and get what belongs to
  their database (start time, generation, filegroup) first, while they are
  narrow; adaptive execution broadcasts these lookups when their measured size
  allows,
* they then move once to the tasks of their table, where all other inputs (row
  counts, usage, column lists, sizes) are aggregated and joined in place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbpulse.functions.identity import index_key_of_columns
from dbpulse.operators.measures import (
    CAPTURE,
    INDEX,
    attach_usage,
    database_generations,
    index_sizes,
)
from dbpulse.operators.scope import filter_index_types, filter_index_types_by_policy, select_databases
from dbpulse.operators.scripts import attach_script_inputs, create_statement, drop_statement, filegroup_names
from dbpulse.schemas import INDEX_SNAPSHOT_COLUMNS, LAST_USE_TIMES, USAGE_COUNTERS
from dbpulse.sources.captures import Captures, dedupe

_INDEX_FIELDS = (
    "index_name", "index_type", "data_space_id", "fill_factor", "filter_definition",
    "compression_delay", "no_recompute", "is_unique", "is_unique_constraint", "is_primary_key",
    "is_disabled", "is_hypothetical", "is_padded", "ignore_dup_key", "allow_row_locks",
    "allow_page_locks", "has_filter",
)


def scoped_databases(cat: Captures, only: Iterable[str] | None = None, exclude: Iterable[str] | None = None) -> DataFrame:
    """Databases selected for index collection, with their generation at each capture."""
    # Filters run on the raw scan (pushed into Parquet); copies are identical,
    # so filtering before de-duplication keeps the same rows.
    selected = select_databases(cat.raw("database_list"), "index", only, exclude)
    generations = database_generations(cat.database_list, cat.restore_events).select(
        *CAPTURE, "database_id", "generation_at"
    )
    return selected.join(generations, [*CAPTURE, "database_id"], "inner")


def index_snapshot(
    cat: Captures,
    selector: str | None = "ALL",
    only: Iterable[str] | None = None,
    exclude: Iterable[str] | None = None,
    policy: DataFrame | None = None,
) -> DataFrame:
    """One row per index partition per capture (see module docstring).

    ``policy`` optionally narrows the types per database: rows of
    (database_name, selector), applied on top of ``selector``.
    """
    database = [*CAPTURE, "database_id"]
    databases = scoped_databases(cat, only, exclude).join(cat.instance_polls.select(*CAPTURE, "started_at"), CAPTURE, "inner")
    listed = filter_index_types(cat.raw("index_list"), selector).select(*INDEX, "landed_at", *_INDEX_FIELDS)
    listed = listed.join(databases.join(filegroup_names(cat.filegroup_list), database, "left"), database, "inner").withColumn(
        "filegroup_name", F.try_element_at("filegroup_names", "data_space_id")
    )
    indexes = dedupe(listed.drop("filegroup_names"), "index_list").drop("landed_at")
    if policy is not None:
        indexes = filter_index_types_by_policy(indexes, policy)
    usage = cat.index_usage_counters.select(*INDEX, *USAGE_COUNTERS, *LAST_USE_TIMES)
    measured = attach_script_inputs(attach_usage(indexes, usage), cat.index_column_list, cat.partition_list).join(
        index_sizes(cat.partition_pages), INDEX, "left"
    )
    # Tables are joined last: rows in order of their index are in order of their table too.
    objects = cat.object_list.filter(F.col("is_user_table")).select(
        *CAPTURE, "database_id", "object_id", "schema_name", "table_name", "is_user_table", "is_ms_shipped"
    )
    rows = measured.join(objects, [*CAPTURE, "database_id", "object_id"], "inner").withColumns({
        "create_statement": create_statement(),
        "drop_statement": drop_statement(),
        "index_size_mb": F.coalesce(F.col("index_size_mb"), F.lit(0).cast("decimal(18,2)")),
    })
    return rows.withColumn("index_key", index_key_of_columns()).select(*INDEX_SNAPSHOT_COLUMNS)


def index_identity(snapshot: DataFrame) -> DataFrame:
    """The identity key of each snapshot row."""
    return snapshot.select(
        "server_id", "captured_at", "database_id", "object_id", "index_id", "partition_number", "index_key"
    )
