"""Index history: one row per index identity per server epoch.

Repeated upserts equal one aggregation. For each (identity, epoch) keep the
values of the latest capture, count the distinct captures, and keep the
first and last capture time. The combine step is associative and
commutative, so a full rebuild, an incremental merge of new captures into an
existing history and a streaming fold all give the same rows, in any order
or split of the input.

Counters are cumulative since the server's start, so the latest value of an
epoch is its total; lifetime usage is the sum over epochs, never over
captures.

The aggregation groups on the narrow ``index_key`` plus ``started_at`` and
carries everything else in one struct picked by ``max_by``. Before that, repeated
captures of an index shrink to one row per task, without being sorted or moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbpulse.schemas import INDEX_HISTORY_COLUMNS

_CARRIED = tuple(
    c for c in INDEX_HISTORY_COLUMNS
    if c not in ("index_key", "started_at", "index_metrics_checks", "date_initially_checked", "date_last_checked")
)

# The table, so that captures already dealt by table stay in place, the identity, and all texts.
_FOLD_KEYS = (
    "server_id", "database_id", "object_id", "index_key", "started_at", "database_name", "schema_name", "table_name",
    "index_name", "index_type", "filter_definition", "create_statement", "drop_statement",
)


def _unpack(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.col(f"v.{c}").alias(c) if c in _CARRIED else F.col(c) for c in INDEX_HISTORY_COLUMNS]
    )


def fold_index_history(snapshot: DataFrame) -> DataFrame:
    """History from snapshot rows alone (no prior history).

    An index key occurs once per capture, so rows are captures and a plain
    count serves. A distinct count would shuffle every row at full width.

    Captures with equal texts are folded first. Texts are then grouping columns and only numbers,
    times and flags are aggregated, which Spark does in a hash table of one row per group. Aggregating
    texts would sort all captures with their scripts, in memory or on disk.
    """
    folded = snapshot.groupBy(*_FOLD_KEYS).agg(
        *[F.max_by(c, "captured_at").alias(c) for c in _CARRIED if c not in _FOLD_KEYS],
        F.count(F.lit(1)).alias("index_metrics_checks"),
        F.min("captured_at").alias("date_initially_checked"),
        F.max("captured_at").alias("date_last_checked"),
    )
    return combine_index_history(folded)


def combine_index_history(partials: DataFrame) -> DataFrame:
    """Merge history rows of disjoint capture sets into one row per (identity, epoch)."""
    merged = partials.groupBy("index_key", "started_at").agg(
        F.max_by(F.struct(*_CARRIED), F.col("date_last_checked")).alias("v"),
        F.sum("index_metrics_checks").cast("bigint").alias("index_metrics_checks"),
        F.min("date_initially_checked").alias("date_initially_checked"),
        F.max("date_last_checked").alias("date_last_checked"),
    )
    return _unpack(merged)


def new_captures_only(snapshot: DataFrame, merged_captures: DataFrame) -> DataFrame:
    """Snapshot rows of captures not merged before (a capture merges once)."""
    seen = merged_captures.select("server_id", "captured_at").distinct()
    return snapshot.join(seen, ["server_id", "captured_at"], "left_anti")


def merge_index_history(history: DataFrame | None, snapshot: DataFrame, merged_captures: DataFrame | None = None) -> DataFrame:
    """Upsert snapshot rows into existing history on (identity, epoch).

    A new pair inserts a row; an existing pair takes the later capture's
    values, adds the new captures to its count and widens its seen range.
    Captures listed in ``merged_captures`` are skipped. Nothing is deleted.
    """
    fresh = snapshot if merged_captures is None else new_captures_only(snapshot, merged_captures)
    folded = fold_index_history(fresh)
    if history is None:
        return folded
    return combine_index_history(history.select(*INDEX_HISTORY_COLUMNS).unionByName(folded))


def withdrawal_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """History rows that lost captures between two versions, with their captures and reads in both."""
    key = ["server_id", "index_key", "started_at"]

    def measured(history: DataFrame, side: str) -> list[Column]:
        reads = history.user_seeks + history.user_scans + history.user_lookups
        return [history.index_metrics_checks.alias(f"checks_{side}"), reads.alias(f"reads_{side}")]

    names = ("database_name", "schema_name", "table_name", "index_name")
    both = before.select(*key, *names, *measured(before, "before")).join(after.select(*key, *measured(after, "after")), key, "left")
    return both.where("checks_after IS NULL OR checks_after < checks_before").select(
        *key, *names, F.when(F.col("checks_after").isNull(), "removed").otherwise("changed").alias("outcome"),
        "checks_before", "checks_after", "reads_before", "reads_after",
    )


NAMED_INDEX = ("server_id", "database_name", "schema_name", "table_name", "index_name", "index_type")
USER_COUNTERS = ("user_seeks", "user_scans", "user_lookups", "user_updates")


def lifetime_usage(history: DataFrame, imported: DataFrame) -> DataFrame:
    """Lifetime usage of each named index over collected and imported history.

    Counters run on within an epoch, so of an index's rows in one epoch only the
    latest counts. An epoch that was open at the export and goes on in collected polls
    is thus counted once. At equal times collected rows win, then the greatest history id.
    """
    columns = (*NAMED_INDEX, "started_at", *USER_COUNTERS, "date_initially_checked", "date_last_checked")
    rows = history.select(*columns, F.lit(True).alias("collected"), F.lit(None).cast("bigint").alias("history_id")).unionByName(
        imported.select(*columns, F.lit(False).alias("collected"), "history_id")
    )
    order = F.struct("date_last_checked", "collected", "history_id", *USER_COUNTERS)
    epochs = rows.groupBy(*NAMED_INDEX, "started_at").agg(
        F.max_by(F.struct(*USER_COUNTERS), order).alias("counting"),
        F.max("collected").alias("collected"),
        F.min("date_initially_checked").alias("first"),
        F.max("date_last_checked").alias("last"),
    )
    return epochs.groupBy(*NAMED_INDEX).agg(
        F.count(F.lit(1)).alias("epochs"),
        F.count_if(~F.col("collected")).alias("imported_epochs"),
        *[F.sum(f"counting.{counter}").alias(f"total_{counter}") for counter in USER_COUNTERS],
        F.min("first").alias("date_initially_checked"),
        F.max("last").alias("date_last_checked"),
    )
