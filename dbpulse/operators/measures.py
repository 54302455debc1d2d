"""Per-capture index measurements: row counts, sizes, usage and database generations.

Each is an aggregation or join keyed by the capture (server_id, captured_at)
and the catalog ids, so all servers and captures run in one plan. Row counts
and sizes aggregate before they are joined to anything, which keeps the
shuffled rows to one per index or partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbpulse.functions.space import pages_to_mb
from dbpulse.schemas import LAST_USE_TIMES, USAGE_COUNTERS

CAPTURE = ["server_id", "captured_at"]
INDEX = [*CAPTURE, "database_id", "object_id", "index_id"]
PARTITION = [*INDEX, "partition_number"]


def index_row_counts(partition_list: DataFrame) -> DataFrame:
    """Rows of each index at each capture, summed over its partitions."""
    return index_partitions(partition_list).select(*INDEX, "rows")


def index_partitions(partition_list: DataFrame) -> DataFrame:
    """Each index's rows over all partitions (``rows``) and the compression of its first partition."""
    return partition_list.groupBy(*INDEX).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.min_by(F.struct("data_compression", "data_compression_desc"), F.col("partition_number")).alias("_p"),
    ).select(
        *INDEX,
        "rows",
        F.lit(True).alias("has_partition"),
        F.col("_p.data_compression").alias("data_compression"),
        F.col("_p.data_compression_desc").alias("data_compression_desc"),
    )


def index_sizes(partition_pages: DataFrame) -> DataFrame:
    """Size in MB of each index partition, leaving out data pages.

    Data pages are LOB and row-overflow pages, plus in-row data pages for a
    heap or clustered index (index id 0 or 1): what remains is the index's
    own structure, not the table's size.
    """
    data = F.col("lob_used_page_count") + F.col("row_overflow_used_page_count") + F.when(
        F.col("index_id") < 2, F.col("in_row_data_page_count")
    ).otherwise(F.lit(0))
    return partition_pages.select(
        *PARTITION,
        pages_to_mb(F.greatest(F.col("used_page_count") - data, F.lit(0))).alias("index_size_mb"),
    )


def index_usage(index_list: DataFrame, index_usage_counters: DataFrame) -> DataFrame:
    """Usage counters and last-use times of every index; zero counters without a usage row.

    The match includes ``database_id``, so another database's usage under the
    same object and index ids never leaks in.
    """
    indexes = index_list.select(*INDEX).dropDuplicates()
    usage = index_usage_counters.select(*INDEX, *USAGE_COUNTERS, *LAST_USE_TIMES)
    return attach_usage(indexes, usage)


def attach_usage(df: DataFrame, usage: DataFrame) -> DataFrame:
    """Left-join usage on the index key, defaulting counters to 0."""
    joined = df.join(usage, INDEX, "left")
    return joined.select(
        *[c for c in df.columns],
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in USAGE_COUNTERS],
        *LAST_USE_TIMES,
    )


def database_generations(database_list: DataFrame, restore_events: DataFrame) -> DataFrame:
    """Current generation of each database: its latest restore, else its creation time.

    Restores match on the destination name in lower case within the same
    capture. The full timestamp is kept, so restores in different months
    are different generations.
    """
    latest_restore = (
        restore_events.filter(F.col("restore_date").isNotNull() & F.col("destination_database_name").isNotNull())
        .groupBy(*CAPTURE, F.lower("destination_database_name").alias("name_lc"))
        .agg(F.max("restore_date").alias("restored_at"))
    )
    dbs = database_list.select(
        *CAPTURE, "database_id", "database_name", "created_at", F.lower("database_name").alias("name_lc")
    )
    return dbs.join(latest_restore, [*CAPTURE, "name_lc"], "left").select(
        *CAPTURE,
        "database_id",
        "database_name",
        F.coalesce("restored_at", "created_at").alias("generation_at"),
    )
