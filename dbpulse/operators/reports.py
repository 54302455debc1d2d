"""Reports over index history: lifetime totals, the current epoch, rarely used,
unused and scriptable indexes.

"Current" means the row's epoch equals the start time in the server's latest
instance poll; "active" means neither disabled nor hypothetical (a null flag
is not false). The current-epoch table has one row per server, so the semi
join that applies it is broadcast by adaptive execution.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.functions.times import local_time


USER_COUNTERS = ("user_seeks", "user_scans", "user_lookups", "user_updates")
USER_TIMES = ("last_user_seek", "last_user_scan", "last_user_lookup", "last_user_update")
SYSTEM_COUNTERS = ("system_seeks", "system_scans", "system_lookups", "system_updates")
SYSTEM_TIMES = ("last_system_seek", "last_system_scan", "last_system_lookup", "last_system_update")
SEEN = ("index_metrics_checks", "date_initially_checked", "date_last_checked", "started_at")
PROPERTIES = (
    "is_unique", "is_unique_constraint", "is_primary_key", "is_disabled", "is_hypothetical",
    "allow_row_locks", "allow_page_locks", "fill_factor", "has_filter", "filter_definition",
)
KEY_HEAD = ("server_id", "database_id", "index_id", "partition_number", "generation_at", "create_statement")
NAMES = ("database_name", "schema_name", "table_name", "index_name", "index_type")


def reads() -> Column:
    return F.col("user_seeks") + F.col("user_scans") + F.col("user_lookups")


def current_epochs(instance_polls: DataFrame) -> DataFrame:
    """Each server's current start time: that of its latest poll."""
    return instance_polls.groupBy("server_id").agg(
        F.max_by("started_at", "captured_at").alias("started_at")
    )


def is_active() -> Column:
    return (F.col("is_disabled") == F.lit(False)) & (F.col("is_hypothetical") == F.lit(False))


def current_active(history: DataFrame, instance_polls: DataFrame) -> DataFrame:
    return history.join(current_epochs(instance_polls), ["server_id", "started_at"], "left_semi").filter(is_active())


def index_totals(history: DataFrame) -> DataFrame:
    """Per identity, its latest epoch's row plus all-epoch totals (no current or active filter)."""
    latest = (
        "database_name", "schema_name", "table_name", "index_name", "index_type", "rows", "index_size_mb",
        *USER_COUNTERS, "index_metrics_checks", "started_at", "is_disabled", "is_hypothetical", "drop_statement",
    )
    agg = history.groupBy("index_key").agg(
        F.max_by(F.struct(*KEY_HEAD, *latest), F.col("started_at")).alias("v"),
        *[F.sum(c).cast("bigint").alias(f"total_{c}") for c in USER_COUNTERS],
        F.sum("index_metrics_checks").cast("bigint").alias("total_index_metrics_checks"),
        F.min("date_initially_checked").alias("date_initially_checked"),
        F.max("date_last_checked").alias("date_last_checked"),
    )
    return agg.select(
        *[F.col(f"v.{c}").alias(c) for c in (*KEY_HEAD, *NAMES, "rows", "index_size_mb", *USER_COUNTERS,
                                             "index_metrics_checks", "started_at")],
        *[f"total_{c}" for c in USER_COUNTERS],
        "total_index_metrics_checks", "date_initially_checked", "date_last_checked",
        F.col("v.is_disabled").alias("is_disabled"),
        F.col("v.is_hypothetical").alias("is_hypothetical"),
        F.col("v.drop_statement").alias("drop_statement"),
    )


CURRENT_USAGE_COLUMNS = (
    *KEY_HEAD, *NAMES, *USER_COUNTERS, *USER_TIMES, *SYSTEM_COUNTERS, *SYSTEM_TIMES,
    "index_metrics_checks", "date_initially_checked", "date_last_checked", "started_at", "drop_statement",
)


def current_index_usage(history: DataFrame, instance_polls: DataFrame) -> DataFrame:
    """Counters and last-use times of active indexes in each server's current epoch."""
    return current_active(history, instance_polls).select(*CURRENT_USAGE_COLUMNS)


def current_index_details(history: DataFrame, instance_polls: DataFrame) -> DataFrame:
    """Partition, rows, size, properties and scripts of active indexes in the current epoch."""
    return current_active(history, instance_polls).select(
        *KEY_HEAD, *NAMES, "rows", "index_size_mb", *PROPERTIES,
        "index_metrics_checks", "date_initially_checked", "date_last_checked", "started_at", "drop_statement",
    )


def eligible_for_drop(history: DataFrame, instance_polls: DataFrame) -> DataFrame:
    """Current, active, non-primary-key rows above index id 1 (unique constraints stay in)."""
    return current_active(history, instance_polls).filter(
        (F.col("is_primary_key") == F.lit(False)) & (F.col("index_id") > 1)
    )


def rarely_used_indexes(history: DataFrame, instance_polls: DataFrame, ratio: float | Decimal = Decimal("0.25")) -> DataFrame:
    """Current indexes read less than ``ratio`` times their updates, or never read.

    The comparison is exact decimal arithmetic (strict).
    """
    r = F.lit(Decimal(str(ratio)))
    # A 64-bit count has 19 digits, which leaves room for 18 of the ratio.
    updates = F.col("user_updates").cast("decimal(19,0)")
    cond = (reads().cast("decimal(19,0)") < r * updates) | (reads() == 0)
    return eligible_for_drop(history, instance_polls).filter(cond).select(
        *KEY_HEAD, *NAMES, *USER_COUNTERS, *USER_TIMES, "rows", "index_size_mb",
        "index_metrics_checks", "date_initially_checked", "date_last_checked", "started_at", "drop_statement",
    )


def index_scripts(history: DataFrame, instance_polls: DataFrame, as_of: dt.datetime | Column, days: int = 5) -> DataFrame:
    """Newest CREATE and DROP scripts of current active indexes seen within ``days`` of ``as_of``.

    One row per (server, database, schema, table, index name, type): the
    latest last-seen, ties to the smallest identity key.
    """
    as_of_col = local_time(as_of)
    since = as_of_col - F.make_dt_interval(F.lit(days))
    group = ["server_id", *NAMES]
    rows = current_active(history, instance_polls).filter(
        F.col("create_statement").isNotNull() & (F.col("date_last_checked") > since)
    )
    w = Window.partitionBy(*group).orderBy(F.col("date_last_checked").desc(), F.col("index_key").asc())
    return (
        rows.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select(*group, "create_statement", "drop_statement")
    )


def unused_indexes(history: DataFrame, instance_polls: DataFrame, min_checks: int = 7) -> DataFrame:
    """Identities never read in any recorded epoch, observed at least ``min_checks`` times,
    that are current, active and droppable."""
    lifetime = history.groupBy("index_key").agg(
        F.max(reads()).alias("_max_reads"),
        F.sum("user_updates").cast("bigint").alias("total_user_updates"),
        F.sum("index_metrics_checks").cast("bigint").alias("total_index_metrics_checks"),
        F.min("date_initially_checked").alias("_first_seen"),
    ).filter((F.col("_max_reads") == 0) & (F.col("total_index_metrics_checks") >= min_checks))
    current = eligible_for_drop(history, instance_polls).select(
        "index_key", *KEY_HEAD, *NAMES, "rows", "index_size_mb", "drop_statement"
    )
    return current.join(lifetime, "index_key", "inner").select(
        *KEY_HEAD, *NAMES, "rows", "index_size_mb", "total_user_updates", "total_index_metrics_checks",
        F.col("_first_seen").alias("date_initially_checked"), "drop_statement",
    )

