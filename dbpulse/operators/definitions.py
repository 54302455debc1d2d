"""Index definitions at each database's latest capture: duplicates, overlaps and script export.

Comparisons never pair every index of a table with every other. Duplicates
are indexes that share one grouping key (table, key list, included list,
filter); overlaps join each index's key list to the exploded proper
prefixes of the other indexes' key lists, an equi-join on (table, prefix).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.operators.measures import INDEX
from dbpulse.operators.monitoring import latest_per
from dbpulse.operators.scripts import index_column_lists, key_column_arrays
from dbpulse.operators.usage import index_usage_deltas

TABLE = ["server_id", "captured_at", "database_id", "object_id"]
ROWSTORE_TREES = ("NONCLUSTERED", "CLUSTERED")


def latest_indexes(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows at each database's latest capture, collapsed over partitions (size summed)."""
    latest = latest_per(snapshot, ["server_id", "database_id"])
    return latest.groupBy(*INDEX).agg(
        *[
            F.max(c).alias(c)
            for c in (
                "database_name", "schema_name", "table_name", "index_name", "index_type", "is_disabled",
                "is_hypothetical", "is_unique", "is_unique_constraint", "is_primary_key", "has_filter",
                "filter_definition", "create_statement", "drop_statement",
            )
        ],
        F.sum("index_size_mb").cast("decimal(18,2)").alias("index_size_mb"),
    )


def _active_trees(indexes: DataFrame) -> DataFrame:
    return indexes.filter(
        F.col("index_type").isin(*ROWSTORE_TREES)
        & (F.col("is_disabled") == F.lit(False))
        & (F.col("is_hypothetical") == F.lit(False))
    )


def duplicate_indexes(snapshot: DataFrame, index_column_list: DataFrame) -> DataFrame:
    """Indexes whose key list, included list and filter equal those of a lower-id index on the same table."""
    lists = index_column_lists(index_column_list)
    candidates = _active_trees(latest_indexes(snapshot)).join(lists, INDEX, "left")
    same = Window.partitionBy(*TABLE, "key_columns", "included_columns", "filter_definition")
    return (
        candidates.withColumn("duplicate_of_index_id", F.min("index_id").over(same))
        .filter(F.col("index_id") > F.col("duplicate_of_index_id"))
        .select(
            "server_id", "database_name", "schema_name", "table_name", "index_id", "index_name",
            "duplicate_of_index_id", "key_columns", "index_size_mb",
        )
    )


def overlapping_indexes(snapshot: DataFrame, index_column_list: DataFrame) -> DataFrame:
    """Pairs (A, B) where nonclustered A's key list is a proper leading part of B's on the same table."""
    trees = (
        _active_trees(latest_indexes(snapshot))
        .filter(~F.coalesce(F.col("has_filter"), F.lit(False)))
        .join(key_column_arrays(index_column_list), INDEX, "inner")
    )
    narrow = trees.filter(F.col("index_type") == "NONCLUSTERED").select(
        *TABLE, "database_name", "schema_name", "table_name", "index_id", "index_name",
        F.array_join("key_list", ", ").alias("prefix"),
    )
    prefixes = trees.filter(F.size("key_list") > 1).select(
        *TABLE,
        F.col("index_id").alias("covering_index_id"),
        F.col("index_name").alias("covering_index_name"),
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size("key_list") - 1),
                lambda n: F.array_join(F.slice("key_list", 1, n), ", "),
            )
        ).alias("prefix"),
    )
    return narrow.join(prefixes, [*TABLE, "prefix"], "inner").select(
        "server_id", "database_name", "schema_name", "table_name", "index_id", "index_name",
        "covering_index_id", "covering_index_name",
    )


def covering_pairs(indexes: DataFrame) -> DataFrame:
    """Which index can do another's work: ``index_id`` covered by ``covering_index_id`` of the same table.

    The covering index is read, has the same filter, starts with the other's
    keys and directions and holds its included columns. Of two that cover each
    other, only the smaller id does. ``indexes`` has key_list (``[a] ASC``
    entries), columns (names of key and included columns), included (names) and unread.
    """
    keys = F.array_join("key_list", ", ")
    narrow = indexes.select(*TABLE, "index_id", "filter_definition", "included", "columns", "unread", keys.alias("keys"))
    prefixes = F.transform(F.sequence(F.lit(1), F.size("key_list")), lambda n: F.array_join(F.slice("key_list", 1, n), ", "))
    wide = indexes.where("NOT unread").select(
        *[F.col(c).alias(f"_{c}") for c in TABLE], F.col("index_id").alias("covering_index_id"), F.col("filter_definition").alias("_filter"),
        F.col("included").alias("_included"), F.col("columns").alias("_columns"), keys.alias("_keys"), F.explode(prefixes).alias("_prefix"),
    )
    same = F.col("filter_definition").eqNullSafe(F.col("_filter")) & (F.col("keys") == F.col("_prefix"))
    for column in TABLE:
        same &= F.col(column) == F.col(f"_{column}")
    holds = F.size(F.array_except("included", "_columns")) == 0
    mutual = ~F.col("unread") & (F.col("keys") == F.col("_keys")) & (F.size(F.array_except("_included", "columns")) == 0)
    other = F.when(mutual, F.col("covering_index_id") < F.col("index_id")).otherwise(F.col("covering_index_id") != F.col("index_id"))
    return narrow.join(wide, same & holds & other, "inner").select(*TABLE, "index_id", "covering_index_id")


_INDEX_ID = ["server_id", "database_id", "object_id", "index_id"]


def index_cleanup_plan(snapshot: DataFrame, index_column_list: DataFrame, min_captures: int = 7) -> DataFrame:
    """Indexes that can be dropped together: unread ones, and those that a remaining index covers."""
    return cleanup_plan_of(cleanup_candidates(snapshot, index_column_list, min_captures))


def cleanup_candidates(snapshot: DataFrame, index_column_list: DataFrame, min_captures: int = 7) -> DataFrame:
    """Active nonclustered indexes at each database's latest capture, with their columns and lifetime use."""
    index = _INDEX_ID
    life = index_usage_deltas(snapshot).groupBy(*index).agg(
        ((F.count(F.lit(1)) >= min_captures) & (F.max("reads") == 0)).alias("unread"), F.sum("update_delta").cast("bigint").alias("total_updates")
    )
    is_included = F.col("is_included_column")
    columns = index_column_list.groupBy(*INDEX).agg(
        F.collect_set(F.when(is_included | (F.col("key_ordinal") > 0), F.col("column_name"))).alias("columns"),
        F.collect_set(F.when(is_included, F.col("column_name"))).alias("included"),
    )
    return (
        _active_trees(latest_indexes(snapshot)).where("index_type = 'NONCLUSTERED'")
        .join(key_column_arrays(index_column_list), INDEX)
        .join(columns, INDEX)
        .join(life, index)
    )


def cleanup_plan_of(indexes: DataFrame) -> DataFrame:
    """The cleanup plan of ``cleanup_candidates``, which it reads several times.

    Whatever covers a covered index and is covered itself is covered by a third
    that covers both, so every covered index has one that stays.
    """
    pairs = covering_pairs(indexes)
    covered = pairs.select(*TABLE, "index_id").distinct()
    droppable = (F.col("is_unique") == F.lit(False)) & (F.col("is_unique_constraint") == F.lit(False)) & (F.col("is_primary_key") == F.lit(False))
    going = indexes.where(droppable).join(covered, [*TABLE, "index_id"], "left_semi").select(*TABLE, F.col("index_id").alias("covering_index_id"))
    kept = pairs.join(going, [*TABLE, "covering_index_id"], "left_anti").groupBy(*TABLE, "index_id").agg(F.min("covering_index_id").alias("_kept"))
    return indexes.where(droppable).join(kept, [*TABLE, "index_id"], "left").where(F.col("unread") | F.col("_kept").isNotNull()).select(
        *_INDEX_ID, "database_name", "schema_name", "table_name", "index_name",
        F.when(F.col("unread"), "unused").otherwise("covered").alias("reason"),
        F.when(~F.col("unread"), F.col("_kept")).alias("kept_index_id"),
        F.col("index_size_mb").alias("size_mb"), "total_updates", "drop_statement", "create_statement",
    )


def index_scripts_at_latest(snapshot: DataFrame) -> DataFrame:
    """CREATE and DROP statements of every index at its database's latest capture."""
    return latest_indexes(snapshot).select(
        "server_id", "database_name", "schema_name", "table_name", "index_name", "index_id", "index_type",
        "create_statement", "drop_statement",
    )


def write_script_files(scripts: DataFrame, path: str) -> None:
    """One UTF-8 text file per server and database, one statement per line.

    Lines are ordered by schema, table and index name, CREATE before DROP.
    Each (server, database) is one shuffle partition, so its folder gets a
    single file.
    """
    lines = scripts.select(
        "server_id", "database_name", "schema_name", "table_name", "index_name", "index_id",
        F.posexplode(F.array("create_statement", "drop_statement")).alias("kind", "value"),
    ).filter(F.col("value").isNotNull())
    (
        lines.repartition("server_id", "database_name")
        .sortWithinPartitions("server_id", "database_name", "schema_name", "table_name", "index_name", "index_id", "kind")
        .select("server_id", "database_name", "value")
        .write.mode("errorifexists")
        .partitionBy("server_id", "database_name")
        .option("encoding", "UTF-8")
        .text(path)
    )
