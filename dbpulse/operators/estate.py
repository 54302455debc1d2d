"""The index estate at each database's latest capture, and counter resets over time.

"Latest capture" is per server and database: a database dropped or taken
offline mid-span is reported as it was last seen. The latest capture is
found with a grouped ``max`` and applied with a semi-join, so only the rows
of that capture flow into the joins that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.operators.measures import CAPTURE, INDEX, index_usage
from dbpulse.operators.monitoring import latest_per
from dbpulse.schemas import USAGE_COUNTERS

_DB = [*CAPTURE, "database_id"]


def disabled_and_hypothetical_indexes(
    index_list: DataFrame, object_list: DataFrame, database_list: DataFrame
) -> DataFrame:
    """Disabled or hypothetical indexes at each database's latest index-list capture."""
    latest = latest_per(index_list, ["server_id", "database_id"])
    flagged = latest.filter(F.col("is_disabled") | F.col("is_hypothetical"))
    objects = object_list.select(*_DB, "object_id", "schema_name", "table_name")
    dbs = database_list.select(*_DB, "database_name")
    return (
        flagged.join(objects, [*_DB, "object_id"], "inner")
        .join(dbs, _DB, "left")
        .select(
            "server_id", "database_id", "object_id", "index_id", "database_name", "schema_name",
            "table_name", "index_name", "index_type", "is_disabled", "is_hypothetical", "captured_at",
        )
    )


def heap_tables(snapshot: DataFrame) -> DataFrame:
    """Heap tables at each database's latest snapshot capture, with rows and nonclustered index count.

    ``snapshot`` is the index snapshot under the ``ALL`` selector.
    """
    latest = latest_per(snapshot, ["server_id", "database_id"])
    tables = [*_DB, "object_id"]
    nonclustered = (
        latest.filter(F.col("index_type") == "NONCLUSTERED")
        .groupBy(*tables)
        .agg(F.count_distinct("index_id").cast("bigint").alias("nonclustered_indexes"))
    )
    heaps = (
        latest.filter(F.col("index_type") == "HEAP")
        .groupBy(*tables)
        .agg(
            F.max("database_name").alias("database_name"),
            F.max("schema_name").alias("schema_name"),
            F.max("table_name").alias("table_name"),
            F.max("rows").alias("rows"),
        )
    )
    return heaps.join(nonclustered, tables, "left").select(
        "server_id", "database_id", "object_id", "database_name", "schema_name", "table_name", "rows",
        F.coalesce("nonclustered_indexes", F.lit(0).cast("bigint")).alias("nonclustered_indexes"),
    )


def counter_resets(index_list: DataFrame, index_usage_counters: DataFrame, instance_polls: DataFrame) -> DataFrame:
    """Captures where any usage counter of an index fell below the previous capture of the same epoch.

    A counter falls inside an epoch when the database is restored or the
    index rebuilt; history keeps only the later, smaller value.
    """
    usage = index_usage(index_list, index_usage_counters).join(
        instance_polls.select(*CAPTURE, "started_at"), CAPTURE, "inner"
    )
    per_index = Window.partitionBy("server_id", "database_id", "object_id", "index_id").orderBy("captured_at")
    prev = {c: F.lag(c).over(per_index) for c in ("captured_at", "started_at", *USAGE_COUNTERS)}
    fallen = sum(
        (F.when(F.col(c) < F.col(f"prev_{c}"), F.lit(1)).otherwise(F.lit(0)) for c in USAGE_COUNTERS),
        F.lit(0),
    )
    return (
        usage.select(*INDEX, "started_at", *USAGE_COUNTERS, *(v.alias(f"prev_{k}") for k, v in prev.items()))
        .withColumn("counters_reset", fallen.cast("int"))
        .filter((F.col("prev_started_at") == F.col("started_at")) & (F.col("counters_reset") > 0))
        .select(
            "server_id", "database_id", "object_id", "index_id", "captured_at",
            F.col("prev_captured_at").alias("previous_captured_at"), "started_at", "counters_reset",
        )
    )
