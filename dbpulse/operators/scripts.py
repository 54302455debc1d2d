"""CREATE and DROP scripts of indexes, rendered with built-in string expressions.

Scripts are text for review, one line each. Column lists are ordered
aggregations per index; options, the guard and the statement are
``concat`` expressions, which propagate a null part into a null script just
as T-SQL string ``+`` does.

Scriptable indexes are rowstore or columnstore indexes (not heaps, XML or
spatial indexes, nor hypothetical ones) of user tables that are not
vendor-shipped and not ``sysdiagrams``, with a partition row and a
filegroup (indexes on partition schemes have no filegroup row and so no
script).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbpulse.functions.text import on_off, quote_name, sql_literal
from dbpulse.operators.measures import INDEX, PARTITION, index_partitions

COLUMNSTORE_TYPES = ("CLUSTERED COLUMNSTORE", "NONCLUSTERED COLUMNSTORE")
UNSCRIPTED_TYPES = ("HEAP", "XML", "SPATIAL")


# Column list texts as ordered string aggregations (SQL ``listagg ... WITHIN GROUP``):
# keys in key order with their direction, included columns in column order.
# A name is quoted as [name] with each ] doubled. An empty list is null.
_QUOTED = "concat('[', replace(column_name, ']', ']]'), ']')"
KEY_COLUMNS_SQL = (
    f"listagg(CASE WHEN NOT is_included_column AND key_ordinal > 0 THEN concat({_QUOTED}, "
    "CASE WHEN is_descending_key THEN ' DESC' ELSE ' ASC' END) END, ', ') WITHIN GROUP (ORDER BY key_ordinal)"
)
INCLUDED_COLUMNS_SQL = (
    f"listagg(CASE WHEN is_included_column THEN {_QUOTED} END, ', ') WITHIN GROUP (ORDER BY index_column_id)"
)


def index_column_lists(index_column_list: DataFrame) -> DataFrame:
    """Key column list (``[a] ASC, [b] DESC``, by key ordinal) and included list
    (``[c], [d]``, by index column id) of each index; empty lists are null."""
    return index_column_list.groupBy(*INDEX).agg(
        F.expr(KEY_COLUMNS_SQL).alias("key_columns"),
        F.expr(INCLUDED_COLUMNS_SQL).alias("included_columns"),
    )


def key_column_arrays(index_column_list: DataFrame) -> DataFrame:
    """Key columns of each index as an ordered array of ``[a] ASC`` entries (empty arrays dropped)."""
    is_key = ~F.col("is_included_column") & (F.col("key_ordinal") > 0)
    entry = F.struct(
        F.col("key_ordinal").alias("ord"),
        F.concat(
            quote_name(F.col("column_name")),
            F.when(F.col("is_descending_key"), F.lit(" DESC")).otherwise(F.lit(" ASC")),
        ).alias("text"),
    )
    return (
        index_column_list.filter(is_key)
        .groupBy(*INDEX)
        .agg(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["text"]).alias("key_list"))
    )


def options_text() -> Column:
    """The WITH option list of an index partition.

    Rowstore: the five ON/OFF options, a data compression only when
    compressed, SORT_IN_TEMPDB and the fill factor (0 shown as 100).
    Columnstore: the data compression and, when set, the compression delay.
    """
    compression = F.when(
        F.coalesce(F.col("data_compression"), F.lit(0)) != 0,
        F.concat(F.lit("DATA_COMPRESSION = "), F.col("data_compression_desc"), F.lit(", ")),
    ).otherwise(F.lit(""))
    fill = F.when(F.col("fill_factor") == 0, F.lit(100)).otherwise(F.col("fill_factor")).cast("string")
    rowstore = F.concat(
        F.lit("PAD_INDEX = "), on_off(F.col("is_padded")),
        F.lit(", ALLOW_PAGE_LOCKS = "), on_off(F.col("allow_page_locks")),
        F.lit(", ALLOW_ROW_LOCKS = "), on_off(F.col("allow_row_locks")),
        F.lit(", STATISTICS_NORECOMPUTE = "), on_off(F.col("no_recompute")),
        F.lit(", IGNORE_DUP_KEY = "), on_off(F.col("ignore_dup_key")),
        F.lit(", "), compression,
        F.lit("SORT_IN_TEMPDB = ON, FILLFACTOR = "), fill,
    )
    columnstore = F.concat(
        F.lit("DATA_COMPRESSION = "),
        F.col("data_compression_desc"),
        F.when(
            F.col("compression_delay").isNotNull(),
            F.concat(F.lit(", COMPRESSION_DELAY = "), F.col("compression_delay").cast("string")),
        ).otherwise(F.lit("")),
    )
    return F.when(F.col("index_type").isin(*COLUMNSTORE_TYPES), columnstore).otherwise(rowstore)


def index_options(index_list: DataFrame, partition_list: DataFrame) -> DataFrame:
    """The option list of each non-heap index partition at each capture."""
    parts = partition_list.select(*PARTITION, "data_compression", "data_compression_desc")
    return (
        index_list.filter(F.col("index_type") != "HEAP")
        .join(parts, INDEX, "inner")
        .select(*PARTITION, options_text().alias("index_options"))
    )


def attach_filegroups(df: DataFrame, filegroup_list: DataFrame) -> DataFrame:
    """Add the ``filegroup_name`` of each index row's data space."""
    database = ["server_id", "captured_at", "database_id"]
    # Dealt like rows already joined per database, which then stay where they are.
    filegroups = filegroup_list.select(*database, "data_space_id", "filegroup_name").repartition(*database)
    return df.join(filegroups, [*database, "data_space_id"], "left")


def filegroup_names(filegroup_list: DataFrame) -> DataFrame:
    """The few filegroups of each database at each capture, as one map from data space id to name.

    Index rows that look up their database then find their filegroup without another join.
    """
    named = F.struct("data_space_id", "filegroup_name")
    return filegroup_list.where("data_space_id IS NOT NULL").groupBy("server_id", "captured_at", "database_id").agg(
        F.map_from_entries(F.collect_list(named)).alias("filegroup_names")
    )


def attach_script_inputs(df: DataFrame, index_column_list: DataFrame, partition_list: DataFrame) -> DataFrame:
    """Add what else a CREATE script needs to index rows keyed by capture and ids.

    Adds ``key_columns``, ``included_columns``, the index's ``rows`` and the
    compression of its first partition (``has_partition`` says whether it has any).
    """
    return df.join(index_column_lists(index_column_list), INDEX, "left").join(index_partitions(partition_list), INDEX, "left")


def is_scriptable() -> Column:
    """Whether an index row with its script inputs gets a CREATE statement."""
    return (
        ~F.col("index_type").isin(*UNSCRIPTED_TYPES)
        & ~F.coalesce(F.col("is_hypothetical"), F.lit(False))
        & F.coalesce(F.col("is_user_table"), F.lit(False))
        & ~F.coalesce(F.col("is_ms_shipped"), F.lit(True))
        & (F.col("table_name") != "sysdiagrams")
        & F.coalesce(F.col("has_partition"), F.lit(False))
        & F.col("filegroup_name").isNotNull()
    )


def create_statement() -> Column:
    """The guarded single-line CREATE INDEX statement, or null when not scriptable."""
    s, t, i = F.col("schema_name"), F.col("table_name"), F.col("index_name")
    qualified = F.concat(quote_name(s), F.lit("."), quote_name(t))
    rowstore_cols = F.concat(
        F.lit(" ("), F.col("key_columns"), F.lit(")"),
        F.when(
            F.col("included_columns").isNotNull(), F.concat(F.lit(" INCLUDE ("), F.col("included_columns"), F.lit(")"))
        ).otherwise(F.lit("")),
        F.when(F.col("has_filter"), F.concat(F.lit(" WHERE "), F.col("filter_definition"))).otherwise(F.lit("")),
    )
    cols = (
        F.when(F.col("index_type") == "CLUSTERED COLUMNSTORE", F.lit(""))
        .when(
            F.col("index_type") == "NONCLUSTERED COLUMNSTORE",
            F.concat(F.lit(" ("), F.col("included_columns"), F.lit(")")),
        )
        .otherwise(rowstore_cols)
    )
    text = F.concat(
        F.lit("IF NOT EXISTS (SELECT * FROM sys.indexes WHERE object_id = OBJECT_ID('"),
        sql_literal(qualified),
        F.lit("') AND name = '"),
        sql_literal(i),
        F.lit("') BEGIN CREATE "),
        F.when(F.col("is_unique"), F.lit("UNIQUE ")).otherwise(F.lit("")),
        F.col("index_type"),
        F.lit(" INDEX "),
        quote_name(i),
        F.lit(" ON "),
        qualified,
        cols,
        F.lit(" WITH ("),
        options_text(),
        F.lit(") ON "),
        quote_name(F.col("filegroup_name")),
        F.lit("; PRINT 'CREATED "),
        sql_literal(F.concat_ws(".", s, t, i)),
        F.lit("' END;"),
    )
    return F.when(is_scriptable(), text)


def drop_statement() -> Column:
    """``DROP INDEX [i] ON [db].[schema].[table]`` for index ids above 1, else null."""
    return F.when(
        F.col("index_id") > 1,
        F.concat(
            F.lit("DROP INDEX "), quote_name(F.col("index_name")), F.lit(" ON "),
            quote_name(F.col("database_name")), F.lit("."),
            quote_name(F.col("schema_name")), F.lit("."),
            quote_name(F.col("table_name")),
        ),
    )


def _objects(object_list: DataFrame) -> DataFrame:
    return object_list.select(
        "server_id", "captured_at", "database_id", "object_id", "schema_name", "table_name",
        "is_user_table", "is_ms_shipped",
    )


def index_create_scripts(
    index_list: DataFrame,
    object_list: DataFrame,
    index_column_list: DataFrame,
    partition_list: DataFrame,
    filegroup_list: DataFrame,
) -> DataFrame:
    """One CREATE statement per scriptable index at each capture; null where a part of its text is null."""
    candidates = index_list.filter(
        ~F.col("index_type").isin(*UNSCRIPTED_TYPES) & ~F.coalesce(F.col("is_hypothetical"), F.lit(False))
    ).join(
        _objects(object_list).filter(
            F.col("is_user_table") & ~F.col("is_ms_shipped") & (F.col("table_name") != "sysdiagrams")
        ),
        ["server_id", "captured_at", "database_id", "object_id"],
        "inner",
    )
    scripted = attach_script_inputs(attach_filegroups(candidates, filegroup_list), index_column_list, partition_list)
    return scripted.where(is_scriptable()).select(*INDEX, create_statement().alias("create_statement"))


def index_drop_scripts(index_list: DataFrame, object_list: DataFrame, database_list: DataFrame) -> DataFrame:
    """One DROP statement per index with id above 1 whose table is listed at the capture."""
    dbs = database_list.select("server_id", "captured_at", "database_id", "database_name")
    return (
        index_list.filter(F.col("index_id") > 1)
        .select(*INDEX, "index_name")
        .join(_objects(object_list).select(*INDEX[:4], "schema_name", "table_name"), INDEX[:4], "inner")
        .join(dbs, ["server_id", "captured_at", "database_id"], "left")
        .select(*INDEX, drop_statement().alias("drop_statement"))
    )
