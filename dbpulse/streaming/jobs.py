"""Streaming forms of the collections: history, file history, validation and alerts.

Each job reads capture exports arriving under ``arrivals/<table>/`` and
keeps its results under ``warehouse``. Per micro-batch it lands the raw rows
(by batch id, so a replay overwrites itself), finds the polls the batch
touched, and recomputes only what those polls can change:

* index snapshot rows of the touched polls (a late table of a poll
  recomputes that whole poll), then the history of the touched epochs;
  an epoch stays open as long as it needs, with no watermark,
* file rows of touched polls, appended once per (file, capture),
* the classification of touched polls of each table,
* per-server restart events, per-file alerts and per-index deltas.

Results that are recomputed are written as new numbered versions, so
readers see a complete table at every moment while the stream runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbpulse.operators import files, history, monitoring, reports, usage
from dbpulse.operators.snapshot import index_snapshot
from dbpulse.plans import store
from dbpulse.plans.stored_schemas import INDEX_SNAPSHOT_SCHEMA
from dbpulse.schemas import (
    CAPTURE_TABLES,
    FILE_HISTORY_COLUMNS,
    FILE_HISTORY_SCHEMA,
    FILE_TABLES,
    INDEX_HISTORY_COLUMNS,
    INDEX_TABLES,
)
from dbpulse.session import work_folder
from dbpulse.sources.captures import Captures
from dbpulse.sources.ingest import COPIES, REASON, classify, counts
from dbpulse.streaming.arrivals import (
    BATCH,
    anti_null_safe,
    land_batch,
    landed,
    latest_per_poll,
    run_stream,
    semi_null_safe,
    touched_polls,
)

POLL = ["server_id", "captured_at"]
EPOCH = ["server_id", "started_at"]
FILE = ["server_id", "database_id", "file_id"]
FILE_AT = ["server_id", "database_id", "file_id", "captured_at"]
INDEX_ID = ["server_id", "database_id", "object_id", "index_id"]
BATCH_FIELD = T.StructField(BATCH, T.LongType(), True)
LOG_SCHEMA = T.StructType([*INDEX_SNAPSHOT_SCHEMA.fields, BATCH_FIELD])
# What usage deltas need of a snapshot: no scripts, sizes or keys.
USAGE_SCHEMA = T.StructType([
    *[INDEX_SNAPSHOT_SCHEMA[c] for c in (*INDEX_ID, "captured_at", "started_at", *reports.USER_COUNTERS)], BATCH_FIELD
])


class StreamWarehouse:
    """Folders of one streaming job: raw landing, logs, versioned results and the checkpoint."""

    def __init__(self, spark: SparkSession, root: str | None, name: str):
        self.spark = spark
        self.root = (root or work_folder(spark, name)).rstrip("/")
        self.raw = f"{self.root}/raw"
        self.checkpoint = f"{self.root}/checkpoint"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace_part(self, name: str, keep_out: DataFrame, keys: list[str], fresh: DataFrame) -> None:
        """New version of a versioned result: the old rows outside ``keep_out`` plus ``fresh``."""
        old = store.read_latest(self.spark, self.path(name))
        rows = fresh if old is None else anti_null_safe(old, keep_out, keys).unionByName(fresh)
        store.write_version(rows, self.path(name))

    def latest(self, name: str, schema: T.StructType) -> DataFrame:
        found = store.read_latest(self.spark, self.path(name))
        return found if found is not None else self.spark.createDataFrame([], schema)


def _snapshot_touched(wh: StreamWarehouse, polls: DataFrame, batch_id: int, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Recompute snapshot rows of the touched polls into the log, with the columns of ``schema``.

    Returns the rows just written and the whole log. Arrivals only add to a
    poll, never remove from it, so a poll's rows from its latest batch are
    complete.
    """
    frames = landed(wh.spark, wh.raw, INDEX_TABLES, polls)
    snap = index_snapshot(Captures(wh.spark, frames=frames))
    if schema != LOG_SCHEMA:
        # Partition rows of an index are equal in these columns. Tables that give other columns are then not read.
        snap = snap.select(*[c for c in schema.fieldNames() if c != BATCH]).distinct()
    path = f"{wh.path('index_snapshot_log')}/batch={batch_id}"
    snap.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(path)
    new_rows = wh.spark.read.schema(schema).option("basePath", wh.path("index_snapshot_log")).parquet(path)
    log = store.read_batches(wh.spark, wh.path("index_snapshot_log"), schema)
    return new_rows.select(*schema.fieldNames()), log


def _refresh_history(wh: StreamWarehouse, new_rows: DataFrame, log: DataFrame, batch_id: int) -> None:
    """Write history version ``batch_id + 1``.

    Polls seen for the first time are folded and combined with the previous
    version (an associative merge, so cost follows the new rows, not the
    epoch's length). An epoch with a poll that was recomputed, because a
    late table of it arrived, is folded again from the log. A replayed batch
    whose version already exists writes nothing, so no capture counts twice.
    """
    root = wh.path("index_history")
    target = f"{root}/v={batch_id + 1}"
    if store.exists(wh.spark, f"{target}/_SUCCESS"):
        return
    committed = [(n, p) for n, p in store.committed_versions(wh.spark, root) if n <= batch_id]
    previous = wh.spark.read.parquet(committed[-1][1]) if committed else None
    seen_before = log.filter(F.col(BATCH) < batch_id).select(*POLL).distinct()
    refold_epochs = semi_null_safe(new_rows.select(*POLL, "started_at"), seen_before, POLL).select(*EPOCH).distinct().persist()
    if refold_epochs.isEmpty():
        out = history.merge_index_history(previous, new_rows).select(*INDEX_HISTORY_COLUMNS)
    else:
        first_seen = anti_null_safe(anti_null_safe(new_rows, seen_before, POLL), refold_epochs, EPOCH)
        refolded = history.fold_index_history(latest_per_poll(semi_null_safe(log, refold_epochs, EPOCH), POLL))
        kept = None if previous is None else anti_null_safe(previous, refold_epochs, EPOCH)
        merged = history.merge_index_history(kept, first_seen)
        out = merged.select(*INDEX_HISTORY_COLUMNS).unionByName(refolded.select(*INDEX_HISTORY_COLUMNS))
    out.sortWithinPartitions("server_id", "started_at").write.mode("overwrite").parquet(target)
    refold_epochs.unpersist()


def _refresh_deltas(wh: StreamWarehouse, new_rows: DataFrame, log: DataFrame, batch_id: int) -> None:
    """Recompute the deltas of indexes the batch touched (a late capture changes its successor)."""
    indexes = new_rows.select(*INDEX_ID).distinct()
    current = semi_null_safe(latest_per_poll(log, POLL), indexes, INDEX_ID)
    # Dealt by index once, for both dropping copies and comparing captures.
    fresh = usage.index_usage_deltas(current.repartition(*INDEX_ID))
    wh.replace_part("index_usage_deltas", indexes, INDEX_ID, fresh)


def _index_stream(
    spark: SparkSession, arrivals: str, warehouse: str | None, name: str, refresh, schema: T.StructType = LOG_SCHEMA
) -> StreamWarehouse:
    wh = StreamWarehouse(spark, warehouse, name)

    def on_batch(batch: dict[str, DataFrame], batch_id: int) -> None:
        polls = touched_polls(*land_batch(batch, wh.raw, batch_id).values()).persist()
        new_rows, log = _snapshot_touched(wh, polls, batch_id, schema)
        refresh(wh, new_rows, log, batch_id)
        polls.unpersist()

    run_stream(spark, arrivals, INDEX_TABLES, wh.checkpoint, on_batch)
    return wh


def stream_index_history(spark: SparkSession, arrivals: str, warehouse: str | None = None) -> DataFrame:
    """Index history kept current from arriving exports; returns the latest history version."""
    wh = _index_stream(spark, arrivals, warehouse, "index-stream", _refresh_history)
    return store.read_latest(spark, wh.path("index_history")).select(*INDEX_HISTORY_COLUMNS)


def stream_index_usage_deltas(spark: SparkSession, arrivals: str, warehouse: str | None = None) -> DataFrame:
    """Per-capture read and update deltas kept current from arriving exports."""
    wh = _index_stream(spark, arrivals, warehouse, "usage-delta-stream", _refresh_deltas, USAGE_SCHEMA)
    return store.read_latest(spark, wh.path("index_usage_deltas"))


def _append_file_rows(wh: StreamWarehouse, polls: DataFrame) -> DataFrame:
    """Append file rows of touched polls not yet stored; return all files stored for these polls.

    A batch replayed after a stop has no new rows, but what follows from its
    files may still be missing.
    """
    frames = landed(wh.spark, wh.raw, FILE_TABLES, polls)
    snap = files.file_snapshot(Captures(wh.spark, frames=frames)).select(*FILE_HISTORY_COLUMNS)
    stored = store.read_batches(wh.spark, wh.path("file_history"), FILE_HISTORY_SCHEMA)
    fresh = snap.join(stored.select(*FILE_AT), FILE_AT, "left_anti").persist()
    if not fresh.isEmpty():
        store.append_batch(fresh, wh.path("file_history"))
    fresh.unpersist()
    stored = store.read_batches(wh.spark, wh.path("file_history"), FILE_HISTORY_SCHEMA)
    return semi_null_safe(stored, polls, POLL).select(*FILE).distinct()


def _file_stream(spark: SparkSession, arrivals: str, warehouse: str | None, name: str, after=None) -> StreamWarehouse:
    wh = StreamWarehouse(spark, warehouse, name)

    def on_batch(batch: dict[str, DataFrame], batch_id: int) -> None:
        polls = touched_polls(*land_batch(batch, wh.raw, batch_id).values()).persist()
        touched = _append_file_rows(wh, polls)
        if after is not None:
            after(wh, touched)
        polls.unpersist()

    run_stream(spark, arrivals, FILE_TABLES, wh.checkpoint, on_batch)
    return wh


def stream_file_history(spark: SparkSession, arrivals: str, warehouse: str | None = None) -> DataFrame:
    """File history appended from arriving exports, each (file, capture) once."""
    wh = _file_stream(spark, arrivals, warehouse, "file-stream")
    return store.read_batches(spark, wh.path("file_history"), FILE_HISTORY_SCHEMA)


def stream_low_free_space_alerts(
    spark: SparkSession, arrivals: str, warehouse: str | None = None, percent: float = 10
) -> DataFrame:
    """Low free space alerts kept current as file exports arrive (late captures re-placed)."""

    def refresh(wh: StreamWarehouse, touched: DataFrame) -> None:
        stored = store.read_batches(wh.spark, wh.path("file_history"), FILE_HISTORY_SCHEMA)
        fresh = files.free_space_alerts(semi_null_safe(stored, touched, FILE), percent)
        wh.replace_part("alerts", touched, FILE, fresh)

    wh = _file_stream(spark, arrivals, warehouse, "alert-stream", refresh)
    return wh.latest("alerts", files.free_space_alerts(spark.createDataFrame([], FILE_HISTORY_SCHEMA)).schema)


def stream_restart_events(spark: SparkSession, arrivals: str, warehouse: str | None = None) -> DataFrame:
    """One event per server epoch, corrected as late polls arrive."""
    wh = StreamWarehouse(spark, warehouse, "restart-stream")
    tables = ("instance_polls",)

    def on_batch(batch: dict[str, DataFrame], batch_id: int) -> None:
        servers = land_batch(batch, wh.raw, batch_id)["instance_polls"].select("server_id").distinct()
        polls = semi_null_safe(landed(wh.spark, wh.raw, tables)["instance_polls"], servers, ["server_id"])
        fresh = monitoring.restart_events(polls.dropDuplicates(POLL))
        wh.replace_part("restart_events", servers, ["server_id"], fresh)

    run_stream(spark, arrivals, tables, wh.checkpoint, on_batch)
    return store.read_latest(spark, wh.path("restart_events"))


def stream_capture_validation(spark: SparkSession, arrivals: str, warehouse: str | None = None) -> DataFrame:
    """Classify arriving exports as kept, repeated or quarantined; return per-table counts.

    Each touched poll of a table is classified again with all of its rows
    landed so far, so a conflicting pair or a repeat that spans batches ends
    up exactly as a batch landing of all rows would classify it.
    """
    wh = StreamWarehouse(spark, warehouse, "validation-stream")
    tables = tuple(CAPTURE_TABLES)

    def on_batch(batch: dict[str, DataFrame], batch_id: int) -> None:
        for table, rows in land_batch(batch, wh.raw, batch_id).items():
            classified = classify(landed(wh.spark, wh.raw, [table], touched_polls(rows))[table], table)
            classified.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
                f"{wh.path('classified')}/{table}/batch={batch_id}"
            )

    run_stream(spark, arrivals, tables, wh.checkpoint, on_batch)
    return reduce(DataFrame.unionByName, [counts(current_classification(wh, t), t) for t in tables])


def current_classification(wh: StreamWarehouse, table: str) -> DataFrame:
    """The latest classification of every poll of ``table``: kept rows have a null reason."""
    schema = T.StructType(
        [
            *CAPTURE_TABLES[table].fields,
            T.StructField(COPIES, T.LongType(), True),
            T.StructField(REASON, T.StringType(), True),
            T.StructField(BATCH, T.LongType(), True),
        ]
    )
    log = store.read_batches(wh.spark, f"{wh.path('classified')}/{table}", schema)
    return latest_per_poll(log, POLL)
