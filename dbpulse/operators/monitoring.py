"""Monitoring of the captures themselves: epochs, restores, inventory and ingestion health.

These read the raw exports. Each one aggregates a table down to one row per
poll (or per epoch, restore or database) before anything else happens, so
the shuffled data is the size of the poll schedule, not of the catalog.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.functions.times import micros_between
from dbpulse.operators.measures import CAPTURE, database_generations
from dbpulse.schemas import CAPTURE_TABLES
from dbpulse.sources.captures import Captures

SYSTEM_DATABASE_IDS = (1, 2, 3, 4)

# Tables every complete poll has rows in; the others may be empty for a poll
# (no restores, no used index, no filegroup-backed index, ...).
REQUIRED_TABLES = (
    "instance_polls", "database_list", "object_list", "index_list", "partition_list",
    "partition_pages", "database_file_stats", "master_file_paths",
)

# Data spaces from this id up are partition schemes, which have no filegroup row.
FIRST_PARTITION_SCHEME_ID = 65601


def server_epochs(instance_polls: DataFrame) -> DataFrame:
    """Each server's epochs (start times) with the captures that saw them and the next start."""
    epochs = instance_polls.groupBy("server_id", "started_at").agg(
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
        F.count_distinct("captured_at").cast("bigint").alias("captures"),
    )
    by_server = Window.partitionBy("server_id").orderBy("started_at")
    return epochs.withColumn("next_started_at", F.lead("started_at").over(by_server))


def database_restores(restore_events: DataFrame) -> DataFrame:
    """Each restore once per server, with the first capture that listed it."""
    return restore_events.groupBy("server_id", "restore_history_id").agg(
        F.max("destination_database_name").alias("destination_database_name"),
        F.max("restore_date").alias("restore_date"),
        F.min("captured_at").alias("first_captured_at"),
    )


def latest_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` at the latest ``captured_at`` of each ``keys`` group."""
    latest = df.groupBy(*keys).agg(F.max("captured_at").alias("captured_at"))
    return df.join(latest, [*keys, "captured_at"], "left_semi")


def database_inventory(database_list: DataFrame, restore_events: DataFrame) -> DataFrame:
    """Every database at its server's latest database-list capture, with its generation."""
    dbs = latest_per(database_list, ["server_id"])
    polls = dbs.select(*CAPTURE).distinct()
    restores = restore_events.join(polls, CAPTURE, "left_semi")
    generations = database_generations(dbs, restores).select(*CAPTURE, "database_id", "generation_at")
    return dbs.join(generations, [*CAPTURE, "database_id"], "left").select(
        "server_id", "database_id", "database_name", "state", "source_database_id", "created_at",
        "generation_at", F.col("database_id").isin(*SYSTEM_DATABASE_IDS).alias("is_system"), "captured_at",
    )


def _per_poll(cat: Captures) -> DataFrame:
    """(table_name, server_id, captured_at, first and last landed_at) over all twelve tables."""
    parts = [
        cat.raw(t).groupBy(*CAPTURE).agg(
            F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at")
        ).withColumn("table_name", F.lit(t))
        for t in CAPTURE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def capture_completeness(cat: Captures) -> DataFrame:
    """Which tables each poll has arrived in, which required ones are missing, and when it last landed."""
    present = _per_poll(cat).groupBy(*CAPTURE).agg(
        F.array_sort(F.collect_set("table_name")).alias("tables_present"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    required = F.array(*[F.lit(t) for t in sorted(REQUIRED_TABLES)])
    return present.select(
        *CAPTURE,
        "tables_present",
        F.array_sort(F.array_except(required, F.col("tables_present"))).alias("tables_missing"),
        "last_landed_at",
    )


def capture_gaps(instance_polls: DataFrame) -> DataFrame:
    """Dates between a server's first and last poll on which it was not polled."""
    polled = instance_polls.select("server_id", F.to_date("captured_at").alias("missing_date")).distinct()
    span = polled.groupBy("server_id").agg(F.min("missing_date").alias("lo"), F.max("missing_date").alias("hi"))
    every_day = span.select("server_id", F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    return every_day.join(polled, ["server_id", "missing_date"], "left_anti")


def _hours_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def late_captures(cat: Captures, threshold_hours: float = 24) -> DataFrame:
    """Per table, polls whose first rows landed more than ``threshold_hours`` after capture."""
    lateness = _hours_between(F.col("captured_at"), F.col("first_landed_at"))
    return (
        _per_poll(cat)
        .withColumn("lateness_hours", lateness)
        .filter(F.col("lateness_hours") > F.lit(float(threshold_hours)))
        .select("table_name", *CAPTURE, "first_landed_at", "lateness_hours")
    )


def _orphans(name: str, child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    keys = [*CAPTURE, "database_id", *keys]
    missing = child.select(*keys).join(parent.select(*keys).distinct(), keys, "left_anti")
    return missing.groupBy(*CAPTURE).agg(F.count(F.lit(1)).alias("orphans")).withColumn("check_name", F.lit(name))


def catalog_orphans(cat: Captures) -> DataFrame:
    """Counts of rows whose parent row is missing in the same capture, per check and capture.

    Child rows are the de-duplicated rows of each table, so a re-sent row
    counts once.
    """
    scheme_backed = cat.index_list.filter(F.col("data_space_id") < FIRST_PARTITION_SCHEME_ID)
    checks = [
        _orphans("index_without_object", cat.index_list, cat.object_list, ["object_id"]),
        _orphans("column_without_index", cat.index_column_list, cat.index_list, ["object_id", "index_id"]),
        _orphans("partition_without_index", cat.partition_list, cat.index_list, ["object_id", "index_id"]),
        _orphans(
            "pages_without_partition", cat.partition_pages, cat.partition_list,
            ["object_id", "index_id", "partition_number"],
        ),
        _orphans("usage_without_index", cat.index_usage_counters, cat.index_list, ["object_id", "index_id"]),
        _orphans("filegroup_missing", scheme_backed, cat.filegroup_list, ["data_space_id"]),
        _orphans("file_without_path", cat.database_file_stats, cat.master_file_paths, ["file_id"]),
    ]
    return reduce(DataFrame.unionByName, checks).filter(F.col("orphans") > 0).select(
        "check_name", *CAPTURE, F.col("orphans").cast("bigint")
    )


def restart_events(instance_polls: DataFrame) -> DataFrame:
    """One event per server epoch: the first capture showing it and the epoch before it."""
    epochs = instance_polls.groupBy("server_id", "started_at").agg(F.min("captured_at").alias("first_captured_at"))
    by_server = Window.partitionBy("server_id").orderBy("started_at")
    return epochs.withColumn("previous_started_at", F.lag("started_at").over(by_server))
