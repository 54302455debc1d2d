"""Table activity by calendar day, and a usage log that stays small over the years.

Both work on the reads and updates between consecutive captures of an index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.functions.times import micros_between
from dbpulse.operators.reports import reads
from dbpulse.operators.usage import INDEX_ID, per_capture, with_deltas

TABLE = ["server_id", "database_id", "object_id"]
TABLE_NAMES = ("database_name", "schema_name", "table_name")
USAGE_LOG_COLUMNS = (*INDEX_ID, "captured_at", "started_at", "reads", "updates")


def usage_log(snapshot: DataFrame, *columns: str) -> DataFrame:
    """One row per index and capture with its running reads and updates, and further ``columns``."""
    rows = per_capture(snapshot, "started_at", "user_seeks", "user_scans", "user_lookups", "user_updates", *columns)
    return rows.select(
        *INDEX_ID, "captured_at", "started_at",
        reads().cast("bigint").alias("reads"), F.col("user_updates").cast("bigint").alias("updates"), *columns,
    )


def daily_table_activity(snapshot: DataFrame) -> DataFrame:
    """Reads and writes of each table on each calendar day, spread evenly over the time between captures.

    A delta covers the time since the index's previous capture, or since the server's start if
    that is later or there is none, and is shared out over the dates by their part of that
    time. Reads add up over all indexes. Writes come from the heap or clustered index alone,
    as every further index counts the same change again.

    Rows move once, to their table: its deltas, its sums per time span, its names and its days
    all group within that partitioning. A table's rows are bounded by its indexes and captures.
    Deltas over one time span are summed before the span is split into days.
    """
    by_index = Window.partitionBy(*INDEX_ID).orderBy("captured_at")
    rows = usage_log(snapshot, *TABLE_NAMES).repartition(*TABLE)
    covered = rows.withColumn("_from", F.greatest(F.lag("captured_at").over(by_index), "started_at"))
    writes = F.when(F.col("index_id") < 2, F.col("update_delta")).otherwise(0)
    spans = with_deltas(covered).groupBy(*TABLE, "captured_at", "_from").agg(
        F.sum("read_delta").alias("_reads"), F.sum(writes).alias("_writes"), F.first(F.struct(*TABLE_NAMES)).alias("_names")
    )
    latest = F.max_by("_names", "captured_at").over(Window.partitionBy(*TABLE)).alias("_names")
    start, end = F.col("_from"), F.col("captured_at")
    lasting = start < end
    # A span that ends at midnight has no time on the day that begins there.
    first = F.to_date(F.when(lasting, start).otherwise(end))
    last = F.to_date(F.when(lasting, end - F.expr("INTERVAL '0.000001' SECOND")).otherwise(end))
    days = spans.select(
        *TABLE, "captured_at", "_from", "_reads", "_writes", latest, F.explode(F.sequence(first, last)).alias("activity_date")
    )
    midnight, next_midnight = (F.date_add("activity_date", n).cast("timestamp_ntz") for n in (0, 1))
    share = F.when(
        lasting, micros_between(F.greatest(start, midnight), F.least(end, next_midnight)) / micros_between(start, end)
    ).otherwise(1.0)
    return days.groupBy(*TABLE, "activity_date").agg(
        F.first("_names").alias("_names"), F.sum(F.col("_reads") * share).alias("reads"), F.sum(F.col("_writes") * share).alias("writes")
    ).select(*TABLE, "activity_date", "_names.*", "reads", "writes")


def thin_usage_log(log: DataFrame, latest_polls: DataFrame, days: int = 30) -> DataFrame:
    """Keep every capture of the last ``days`` and one a week before that, with deltas over the kept rows.

    ``latest_polls`` gives each server's latest poll. Of an index's older rows, the last in each
    calendar week (from Monday) stays. So do its first row and both rows around a restart or a
    fall of a counter, so that the deltas still add up to every read and update. Thinning
    again, or every night, leaves the same rows as thinning once.
    """
    by_index = Window.partitionBy(*INDEX_ID).orderBy("captured_at")
    recent = F.col("captured_at") > F.col("latest") - F.make_dt_interval(F.lit(days))
    week = F.trunc(F.to_date("captured_at"), "week")
    values = F.struct("started_at", "reads", "updates", recent.alias("recent"), week.alias("week"))
    rows = log.select(*USAGE_LOG_COLUMNS).join(latest_polls.select("server_id", "latest"), "server_id").withColumn("_row", values)
    rows = rows.withColumns({"_before": F.lag("_row").over(by_index), "_after": F.lead("_row").over(by_index)})

    def reset(earlier: str, later: str) -> Column:
        fell = [F.col(f"{later}.{counter}") < F.col(f"{earlier}.{counter}") for counter in ("reads", "updates")]
        return (F.col(f"{later}.started_at") != F.col(f"{earlier}.started_at")) | fell[0] | fell[1]

    closes_week = F.col("_after").isNull() | F.col("_after.recent") | (F.col("_after.week") != F.col("_row.week"))
    kept = F.col("_row.recent") | closes_week | F.col("_before").isNull() | reset("_before", "_row") | reset("_row", "_after")
    return with_deltas(rows.where(kept).select(*USAGE_LOG_COLUMNS))
