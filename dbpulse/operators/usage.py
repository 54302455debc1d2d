"""Index usage analyses over the snapshot log and the history.

Counters are running totals since the last reset, so work per index happens
in windows ordered by capture time within one index (``lag``), and lifetime
figures add the last value of each epoch. Every window is partitioned by the
index key (server, database, object, index), which spreads even the largest
server over many tasks; per-database rankings run on per-index aggregates
and keep only the top rows per group (``WindowGroupLimit``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.functions.times import local_time, micros_between
from dbpulse.operators.monitoring import latest_per
from dbpulse.operators.reports import current_index_details, current_index_usage, rarely_used_indexes, reads

INDEX_ID = ["server_id", "database_id", "object_id", "index_id"]
NAME_COLUMNS = ("database_name", "schema_name", "table_name", "index_name")
# An index identity without its partition: one definition in one generation.
INDEX_IDENTITY = (
    "server_id", "database_id", "database_name", "schema_name", "table_name", "index_name", "index_id",
    "index_type", "generation_at", "create_statement",
)


def per_capture(snapshot: DataFrame, *columns: str) -> DataFrame:
    """One row per index and capture; per-index values repeat on partition rows, so any one serves."""
    return snapshot.select(*INDEX_ID, "captured_at", *columns).dropDuplicates([*INDEX_ID, "captured_at"])


def _delta(value: str, prev: str, prev_epoch: str) -> Column:
    restarted = F.col(prev_epoch).isNull() | (F.col(prev_epoch) != F.col("started_at"))
    fell = F.col(value) < F.col(prev)
    return F.when(restarted | fell, F.col(value)).otherwise(F.col(value) - F.col(prev))


def index_usage_deltas(snapshot: DataFrame) -> DataFrame:
    """Reads and updates of each index between consecutive captures.

    A delta is the raw value at an index's first capture of an epoch or
    after a counter fell (a reset), else the difference from the previous
    capture.
    """
    rows = per_capture(snapshot, "started_at", "user_seeks", "user_scans", "user_lookups", "user_updates").select(
        *INDEX_ID, "captured_at", "started_at",
        reads().cast("bigint").alias("reads"), F.col("user_updates").cast("bigint").alias("updates"),
    )
    return with_deltas(rows)


def with_deltas(rows: DataFrame) -> DataFrame:
    """Per-capture rows with ``read_delta`` and ``update_delta`` since the index's previous capture."""
    w = Window.partitionBy(*INDEX_ID).orderBy("captured_at")
    lagged = rows.select(
        "*",
        F.lag("started_at").over(w).alias("_prev_epoch"),
        F.lag("reads").over(w).alias("_prev_reads"),
        F.lag("updates").over(w).alias("_prev_updates"),
    )
    return lagged.select(
        *rows.columns,
        _delta("reads", "_prev_reads", "_prev_epoch").alias("read_delta"),
        _delta("updates", "_prev_updates", "_prev_epoch").alias("update_delta"),
    )


def index_change_impact(snapshot: DataFrame, days: int = 7) -> DataFrame:
    """Reads, updates and size of an index in the ``days`` before and after each change of its CREATE script.

    Before ends with the last capture of the old definition, after starts behind the first of the
    new one, so the delta at the change itself counts in neither. Every capture
    sums the deltas around it in a time range over its index's own captures,
    and a change reads them off its two captures: no change meets a capture in a join.
    """
    captures = with_deltas(snapshot.groupBy(*INDEX_ID, "captured_at").agg(
        F.max("started_at").alias("started_at"),
        F.max(reads()).cast("bigint").alias("reads"),
        F.max("user_updates").cast("bigint").alias("updates"),
        F.max("create_statement").alias("new_statement"),
        F.sum("index_size_mb").cast("decimal(18,2)").alias("size_after_mb"),
    )).withColumn("_at", micros_between(F.lit("2000-01-01").cast("timestamp_ntz"), F.col("captured_at")))
    by_index, span = Window.partitionBy(*INDEX_ID), days * 86_400_000_000
    sides = {"before": by_index.orderBy("_at").rangeBetween(1 - span, 0), "after": by_index.orderBy("_at").rangeBetween(1, span)}
    zero = F.lit(0).cast("bigint")
    summed = captures.select("*", *[
        F.coalesce(value.over(window), zero).alias(f"{name}_{side}")
        for side, window in sides.items()
        for name, value in (("captures", F.count(F.lit(1))), ("reads", F.sum("read_delta")), ("updates", F.sum("update_delta")))
    ])
    previous = {
        "previous_captured_at": "captured_at", "old_statement": "new_statement", "size_before_mb": "size_after_mb",
        **{f"{name}_before": f"{name}_before" for name in ("captures", "reads", "updates")},
    }
    in_order = by_index.orderBy("captured_at")
    paired = summed.withColumns({name: F.lag(column).over(in_order) for name, column in previous.items()})
    return paired.where(F.col("previous_captured_at").isNotNull() & ~F.col("old_statement").eqNullSafe(F.col("new_statement"))).select(
        *INDEX_ID, "captured_at", "previous_captured_at", "old_statement", "new_statement", "captures_before", "captures_after",
        "reads_before", "reads_after", "updates_before", "updates_after", "size_before_mb", "size_after_mb",
    )


def index_usage_trend(deltas: DataFrame, as_of: dt.datetime | Column, days: int = 7) -> DataFrame:
    """Reads in ``(as_of - days, as_of]`` against the ``days`` before, per index."""
    end = local_time(as_of)
    mid = end - F.make_dt_interval(F.lit(days))
    start = end - F.make_dt_interval(F.lit(2 * days))
    at = F.col("captured_at")
    recent = (at > mid) & (at <= end)
    prior = (at > start) & (at <= mid)
    zero = F.lit(0).cast("bigint")
    trend = (
        deltas.filter(recent | prior)
        .groupBy(*INDEX_ID)
        .agg(
            F.sum(F.when(recent, F.col("read_delta")).otherwise(zero)).cast("bigint").alias("recent_reads"),
            F.sum(F.when(prior, F.col("read_delta")).otherwise(zero)).cast("bigint").alias("prior_reads"),
        )
        .withColumn("change", F.col("recent_reads") - F.col("prior_reads"))
    )
    direction = F.when(F.col("change") > 0, "up").when(F.col("change") < 0, "down").otherwise("flat")
    return trend.withColumn("direction", direction)


def index_last_read(snapshot: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Last read time of each index present at its database's latest capture, over all epochs."""
    read_at = F.greatest("last_user_seek", "last_user_scan", "last_user_lookup")
    lifetime = snapshot.groupBy(*INDEX_ID).agg(
        F.max(read_at).alias("last_read_at"),
        F.max_by(F.struct(*NAME_COLUMNS), F.col("captured_at")).alias("_names"),
    )
    present = latest_per(snapshot.select(*INDEX_ID, "captured_at"), ["server_id", "database_id"]).select(
        *INDEX_ID
    ).distinct()
    day = F.lit(86_400_000_000)
    days = F.floor(micros_between(F.col("last_read_at"), local_time(as_of)) / day).cast("bigint")
    return lifetime.join(present, INDEX_ID, "left_semi").select(
        *INDEX_ID, *[F.col(f"_names.{c}").alias(c) for c in NAME_COLUMNS],
        "last_read_at", days.alias("days_since_read"),
    )


def lifetime_reads(snapshot: DataFrame) -> DataFrame:
    """Per index: the sum over epochs of reads at the epoch's last capture, and its latest names."""
    rows = per_capture(snapshot, "started_at", "user_seeks", "user_scans", "user_lookups", *NAME_COLUMNS)
    epochs = rows.groupBy(*INDEX_ID, "started_at").agg(
        F.max_by(reads(), F.col("captured_at")).alias("epoch_reads"),
        F.max_by(F.struct(*NAME_COLUMNS), F.col("captured_at")).alias("_names"),
        F.max("captured_at").alias("_last"),
    )
    return epochs.groupBy(*INDEX_ID).agg(
        F.sum("epoch_reads").cast("bigint").alias("lifetime_reads"),
        F.max_by(F.col("_names"), F.col("_last")).alias("_names"),
    )


def top_used_indexes(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-read indexes of each database over their recorded life."""
    w = Window.partitionBy("server_id", "database_id").orderBy(
        F.col("lifetime_reads").desc(), F.col("index_id").asc(), F.col("object_id").asc()
    )
    return (
        lifetime_reads(snapshot)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(*INDEX_ID, "rank", *[F.col(f"_names.{c}").alias(c) for c in NAME_COLUMNS], "lifetime_reads")
    )


def largest_unused_indexes(unused: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest unused indexes of each server (size summed over partitions)."""
    group = ["server_id", "database_name", "schema_name", "table_name", "index_name", "index_id"]
    sized = unused.groupBy(*group).agg(
        F.sum("index_size_mb").cast("decimal(18,2)").alias("index_size_mb"),
        F.max("drop_statement").alias("drop_statement"),
    )
    w = Window.partitionBy("server_id").orderBy(
        F.col("index_size_mb").desc(), *[F.col(c).asc() for c in group[1:5]]
    )
    return (
        sized.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(*group, "rank", "index_size_mb", "drop_statement")
    )


def unused_index_space(unused: DataFrame) -> DataFrame:
    """Count, size and write load of unused indexes per database."""
    index = ["server_id", "database_name", "schema_name", "table_name", "index_id"]
    per_index = unused.groupBy(*index).agg(
        F.sum("index_size_mb").alias("size_mb"),
        F.max("total_user_updates").alias("total_user_updates"),
    )
    return per_index.groupBy("server_id", "database_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("unused_indexes"),
        F.sum("size_mb").cast("decimal(18,2)").alias("size_mb"),
        F.sum("total_user_updates").cast("bigint").alias("total_user_updates"),
    )


def index_usage_by_database(history: DataFrame, instance_polls: DataFrame) -> DataFrame:
    """Per database in the current epoch: active indexes, their reads, updates and size, and rarely used ones."""
    db = ["server_id", "database_id"]
    # Partition rows of one index can differ in their last capture; counters
    # come from the partition row seen last (equal captures carry equal counters).
    usage = current_index_usage(history, instance_polls).groupBy(*INDEX_IDENTITY).agg(
        F.max_by(
            F.struct("user_seeks", "user_scans", "user_lookups", "user_updates"), F.col("date_last_checked")
        ).alias("c"),
        F.max("date_last_checked").alias("last_seen"),
    ).select(*INDEX_IDENTITY, "last_seen", "c.*")
    counted = usage.groupBy(*db).agg(
        F.max_by("database_name", F.struct("last_seen", "database_name")).alias("database_name"),
        F.count(F.lit(1)).cast("bigint").alias("indexes"),
        F.sum(reads()).cast("bigint").alias("reads"),
        F.sum("user_updates").cast("bigint").alias("updates"),
    )
    sized = current_index_details(history, instance_polls).groupBy(*db).agg(
        F.sum("index_size_mb").cast("decimal(18,2)").alias("size_mb")
    )
    rare = (
        rarely_used_indexes(history, instance_polls)
        .select(*INDEX_IDENTITY)
        .distinct()
        .groupBy(*db)
        .agg(F.count(F.lit(1)).cast("bigint").alias("rarely_used"))
    )
    return (
        counted.join(sized, db, "left")
        .join(rare, db, "left")
        .select(
            *db, "database_name", "indexes", "reads", "updates",
            F.coalesce("size_mb", F.lit(0).cast("decimal(18,2)")).alias("size_mb"),
            F.coalesce("rarely_used", F.lit(0).cast("bigint")).alias("rarely_used"),
        )
    )


def fleet_index_summary(by_database: DataFrame, unused: DataFrame) -> DataFrame:
    """One line per server: databases, indexes, size, rarely used and unused counts."""
    servers = by_database.groupBy("server_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("databases"),
        F.sum("indexes").cast("bigint").alias("indexes"),
        F.sum("size_mb").cast("decimal(18,2)").alias("size_mb"),
        F.sum("rarely_used").cast("bigint").alias("rarely_used"),
    )
    unused_count = (
        unused.select("server_id", "database_name", "schema_name", "table_name", "index_id")
        .distinct()
        .groupBy("server_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("unused"))
    )
    return servers.join(unused_count, "server_id", "left").select(
        "server_id", "databases", "indexes", "size_mb", "rarely_used",
        F.coalesce("unused", F.lit(0).cast("bigint")).alias("unused"),
    )


def index_size_growth(
    snapshot: DataFrame, start: dt.datetime | Column | None = None, end: dt.datetime | Column | None = None
) -> DataFrame:
    """Change in size (summed over partitions) and rows of each index between its first and
    last capture in ``[start, end]`` (unbounded where not given)."""
    rows = snapshot
    if start is not None:
        rows = rows.filter(F.col("captured_at") >= local_time(start))
    if end is not None:
        rows = rows.filter(F.col("captured_at") <= local_time(end))
    captures = rows.groupBy(*INDEX_ID, "captured_at").agg(
        F.sum("index_size_mb").cast("decimal(18,2)").alias("size_mb"),
        F.max("rows").alias("rows"),
    )
    point = F.struct("captured_at", "size_mb", "rows")
    ends = captures.groupBy(*INDEX_ID).agg(
        F.min_by(point, F.col("captured_at")).alias("f"),
        F.max_by(point, F.col("captured_at")).alias("l"),
    )
    return ends.select(
        *INDEX_ID,
        F.col("f.captured_at").alias("first_captured_at"),
        F.col("l.captured_at").alias("last_captured_at"),
        F.col("f.size_mb").alias("first_size_mb"),
        F.col("l.size_mb").alias("last_size_mb"),
        (F.col("l.size_mb") - F.col("f.size_mb")).cast("decimal(18,2)").alias("size_change_mb"),
        F.col("f.rows").alias("first_rows"),
        F.col("l.rows").alias("last_rows"),
        (F.col("l.rows") - F.col("f.rows")).alias("rows_change"),
    )


def index_definition_changes(snapshot: DataFrame) -> DataFrame:
    """Each capture where a named index's CREATE script differs from its previous appearance.

    Nulls compare as values, so gaining or losing a script is a change; a
    change and its reversal are two rows.
    """
    index = ["server_id", "database_name", "schema_name", "table_name", "index_name"]
    per_capture_rows = (
        snapshot.filter(F.col("index_name").isNotNull())
        .groupBy(*index, "captured_at")
        .agg(F.max("create_statement").alias("new_statement"))
    )
    w = Window.partitionBy(*index).orderBy("captured_at")
    lagged = per_capture_rows.select(
        "*",
        F.lag("captured_at").over(w).alias("previous_captured_at"),
        F.lag("new_statement").over(w).alias("old_statement"),
    )
    return lagged.filter(
        F.col("previous_captured_at").isNotNull() & ~F.col("old_statement").eqNullSafe(F.col("new_statement"))
    ).select(*index, "captured_at", "previous_captured_at", "old_statement", "new_statement")


# Relative accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_read_quantiles(deltas: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of per-capture read deltas per server.

    A mergeable quantile sketch per task, combined after the shuffle: the
    rank error is at most ``n / QUANTILE_ACCURACY``, far inside 1 % of n.
    """
    q = F.percentile_approx("read_delta", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return deltas.groupBy("server_id").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")).select(
        "server_id", "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_distinct_definitions(snapshot: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct CREATE statements each server carried (HyperLogLog++)."""
    return snapshot.groupBy("server_id").agg(
        F.approx_count_distinct("create_statement", rsd).cast("bigint").alias("definitions")
    )


# Usage profile thresholds: a read share at or above READ_HEAVY_SHARE is
# read-heavy; reads on fewer than BURSTY_ACTIVE_SHARE of captures, or a
# coefficient of variation of read deltas above BURSTY_VARIATION, is bursty.
READ_HEAVY_SHARE = 0.5
BURSTY_ACTIVE_SHARE = 0.25
BURSTY_VARIATION = 3.0


def index_usage_profiles(deltas: DataFrame) -> DataFrame:
    """Usage profile of each index over its recorded captures: idle, bursty, read-heavy or write-heavy.

    Idle: no read and no update in any capture. Bursty: reads come in few
    captures or in a few large spikes. Otherwise read-heavy when reads are
    at least half of reads plus updates, else write-heavy. All from one
    aggregation per index over the per-capture deltas.
    """
    stats = deltas.groupBy(*INDEX_ID).agg(
        F.count(F.lit(1)).cast("bigint").alias("captures"),
        F.sum("read_delta").cast("bigint").alias("total_reads"),
        F.sum("update_delta").cast("bigint").alias("total_updates"),
        F.count(F.when(F.col("read_delta") > 0, 1)).cast("bigint").alias("read_captures"),
        F.avg(F.col("read_delta").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("read_delta").cast("double")).alias("_sd"),
    )
    active = F.col("read_captures") / F.col("captures")
    variation = F.when(F.col("_mean") > 0, F.col("_sd") / F.col("_mean"))
    total = F.col("total_reads") + F.col("total_updates")
    share = F.when(total > 0, F.col("total_reads") / total)
    profile = (
        F.when(total == 0, "idle")
        .when(
            (F.col("total_reads") > 0)
            & ((active < BURSTY_ACTIVE_SHARE) | (variation > BURSTY_VARIATION)),
            "bursty",
        )
        .when(share >= READ_HEAVY_SHARE, "read_heavy")
        .otherwise("write_heavy")
    )
    return stats.select(
        *INDEX_ID, "captures", "total_reads", "total_updates", "read_captures",
        share.alias("read_share"), variation.alias("read_variation"), profile.alias("profile"),
    )
