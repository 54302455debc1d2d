"""The stored histories of a fleet: what has landed, what it was worked into, and reports of it.

Index history is collected in numbered runs. A run first lands the rows it has
not seen, then logs the snapshot rows of the polls they complete, and last
writes the history version of its number. Each step starts from what the steps
before have committed, so a run that was stopped is made up for by the next one.

A nightly run reads only what its own polls touch. A small table tells which
runs landed rows of a poll, so other runs' rows are never opened. File history is
partitioned by capture date and the snapshot log by week, where the captures of an index
stay together. New polls are folded alone and
combined with the previous history version. Only where a late table completes
an older poll, or a poll is withdrawn, are that poll's epochs folded again from the log.

Withdrawn polls are remembered as time spans per server. Their rows stay in the
append-only tables, but no reader sees them, and copies that arrive later stay out too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbpulse.functions.selector import resolve_index_types
from dbpulse.operators import activity, files
from dbpulse.operators import history as hist
from dbpulse.operators.snapshot import index_snapshot
from dbpulse.plans import store
from dbpulse.plans.stored_schemas import INDEX_SNAPSHOT_SCHEMA
from dbpulse.schemas import CAPTURE_TABLES, FILE_HISTORY_SCHEMA, INDEX_HISTORY_COLUMNS, INDEX_TABLES, SIDE_TABLES
from dbpulse.sources.captures import Captures
from dbpulse.streaming.arrivals import anti_null_safe, semi_null_safe

POLL = ["server_id", "captured_at"]
EPOCH = ["server_id", "started_at"]
BATCH_FIELD = T.StructField("batch", T.IntegerType())
POLL_SCHEMA = T.StructType([T.StructField("server_id", T.StringType()), T.StructField("captured_at", T.TimestampNTZType())])
COLLECTED_SCHEMA = T.StructType([
    *POLL_SCHEMA.fields,
    T.StructField("index_types", T.ArrayType(T.StringType())),
    T.StructField("databases", T.ArrayType(T.StringType())),
    T.StructField("excluded", T.ArrayType(T.StringType())),
])

WITHDRAWN_SCHEMA = T.StructType([
    T.StructField("server_id", T.StringType()), T.StructField("since", T.TimestampNTZType()), T.StructField("before", T.TimestampNTZType())
])


def withdrawn_folder(root: str) -> str:
    return f"{root.rstrip('/')}/withdrawn_polls"


def not_withdrawn(rows: DataFrame, folder: str) -> DataFrame:
    """The rows of polls outside every withdrawn span kept in ``folder``."""
    if not store.committed_batches(rows.sparkSession, folder):
        return rows
    spans = store.read_batches(rows.sparkSession, folder, WITHDRAWN_SCHEMA)
    return rows.join(spans.withColumnRenamed("server_id", "_server_id"), _within_span(F.col("captured_at"), F.col("captured_at")), "left_anti")


def _within_span(first: Column, last: Column) -> Column:
    """Whether the times from ``first`` to ``last`` of a server meet a withdrawn span."""
    return (F.col("server_id") == F.col("_server_id")) & (last >= F.col("since")) & (first < F.col("before"))


def strings(values: Iterable[str] | None) -> Column:
    """An array literal; null for None."""
    return (F.lit(None) if values is None else F.array(*map(F.lit, values))).cast("array<string>")


@dataclass(frozen=True)
class Scope:
    """Some index types of the named databases, or of all but the excluded ones. Names compare exactly."""

    types: tuple[str, ...]
    databases: tuple[str, ...] | None = None
    excluded: tuple[str, ...] = ()

    def admits(self) -> Column:
        """Whether a row of (index_type, database_name) is in scope."""
        named = F.lit(True) if self.databases is None else F.col("database_name").isin(*self.databases)
        return F.col("index_type").isin(*self.types) & named & ~F.col("database_name").isin(*self.excluded)

    def covered(self) -> Column:
        """Whether a collected row (index_types, databases, excluded) takes in all of this scope."""
        types = F.size(F.array_except(strings(self.types), "index_types")) == 0
        if self.databases is None:
            return types & F.col("databases").isNull() & (F.size(F.array_except("excluded", strings(self.excluded))) == 0)
        named = F.col("databases").isNull() | (F.size(F.array_except(strings(self.databases), "databases")) == 0)
        return types & named & ~F.arrays_overlap("excluded", strings(self.databases))

    def columns(self) -> Column:
        return F.struct(strings(self.types).alias("index_types"), strings(self.databases).alias("databases"), strings(self.excluded).alias("excluded"))


def in_scope(scopes: list[Scope]) -> Column:
    return reduce(Column.__or__, [scope.admits() for scope in scopes], F.lit(False))


def policy_scopes(excluded: Iterable[str], policy: dict[str, str], selector: str | None) -> list[Scope]:
    """Scopes of a collection that leaves databases out and chooses index types per database; exclusion wins."""
    left_out = tuple(sorted({*excluded}))
    chosen = {name: resolve_index_types(types) for name, types in policy.items() if name not in left_out}
    others = Scope(resolve_index_types(selector), None, tuple(sorted({*left_out, *chosen})))
    return [*(Scope(types, (name,)) for name, types in sorted(chosen.items())), others]


class IndexWarehouse:
    """Landed capture rows, snapshot log and versioned index history under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_root = f"{self.root}/raw"
        self.landed_root = f"{self.root}/landed_polls"
        self.log_root = f"{self.root}/index_snapshot_log"
        self.collected_root = f"{self.root}/collected_polls"
        self.history_root = f"{self.root}/index_history"
        self.usage_root = f"{self.root}/usage_log"
        self.withdrawn_root = withdrawn_folder(self.root)

    def snapshot_log(self, dates: list[dt.date | None] | None = None) -> DataFrame:
        """The valid snapshot rows: those not withdrawn that no later run has computed again."""
        log, runs = not_withdrawn(self._log(dates), self.withdrawn_root), self._collected()
        # Few polls are computed again, or after a run that stopped once it had logged rows.
        # Without any, the log is not matched with its polls at all.
        stopped = store.batch_numbers(self.spark, self.log_root) - store.batch_numbers(self.spark, self.collected_root)
        first = F.least(F.min("batch").over(Window.partitionBy(*POLL)), F.lit(min(stopped, default=None)))
        again = runs.withColumn("first", first).where("batch > first").drop("first")
        if again.isEmpty():
            return log
        later = again.select(*[F.col(c).alias(f"_{c}") for c in runs.columns])
        replaced = (
            log.server_id.eqNullSafe(F.col("_server_id"))
            & log.captured_at.eqNullSafe(F.col("_captured_at"))
            & (F.col("_batch") > log.batch)
            & F.array_contains("_index_types", log.index_type)
            & (F.col("_databases").isNull() | F.array_contains("_databases", log.database_name))
            & ~F.array_contains("_excluded", log.database_name)
        )
        return log.join(later, replaced, "left_anti")

    def history(self) -> DataFrame | None:
        return store.read_latest(self.spark, self.history_root)

    def _runs(self, polls: DataFrame | None = None) -> list[int]:
        """The runs that landed rows, or rows of ``polls``."""
        known = self._landed_polls()
        return [row.batch for row in (known if polls is None else semi_null_safe(known, polls, POLL)).select("batch").distinct().collect()]

    def _raw(self, table: str, runs: list[int]) -> DataFrame:
        return store.read_batches(self.spark, f"{self.raw_root}/{table}", CAPTURE_TABLES[table], numbers=runs)

    def captures(self) -> Captures:
        """The landed tables as a bundle, for reports that need more than the histories."""
        runs = self._runs()
        return Captures(self.spark, frames={table: not_withdrawn(self._raw(table, runs), self.withdrawn_root) for table in INDEX_TABLES})

    def _log(self, dates: list[dt.date | None] | None = None) -> DataFrame:
        return store.read_batches(self.spark, self.log_root, T.StructType([*INDEX_SNAPSHOT_SCHEMA.fields, BATCH_FIELD]), dates)

    def _landed_polls(self) -> DataFrame:
        """Which polls each run landed new rows of."""
        return store.read_batches(self.spark, self.landed_root, T.StructType([*POLL_SCHEMA.fields, BATCH_FIELD]))

    def _collected(self) -> DataFrame:
        """Which polls each run computed, and for which index types and databases."""
        return store.read_batches(self.spark, self.collected_root, T.StructType([*COLLECTED_SCHEMA.fields, BATCH_FIELD]))

    def _land(self, cat: Captures, run: int) -> None:
        """Append the rows not landed before, compared whole: exports may share out the rows of one poll."""

        def polls(tables: Iterable[DataFrame]) -> DataFrame:
            return reduce(DataFrame.unionByName, [table.select(*POLL) for table in tables]).distinct()

        again = self._runs(polls(map(cat.raw, INDEX_TABLES))) if store.committed_batches(self.spark, self.landed_root) else []
        written = []
        for table in INDEX_TABLES:
            rows, root, schema = cat.raw(table), f"{self.raw_root}/{table}", CAPTURE_TABLES[table]
            if again:
                rows = anti_null_safe(rows, self._raw(table, again), schema.fieldNames())
            written.append(self.spark.read.schema(schema).parquet(store.write_batch(rows, root, run)))
        # Written last: rows of a run that was stopped before do not count as landed.
        store.write_batch(polls(written), self.landed_root, run)

    def _open_polls(self, scopes: list[Scope]) -> DataFrame:
        """Polls with rows that landed after they were last collected for one of the scopes."""
        newest = not_withdrawn(self._landed_polls(), self.withdrawn_root).groupBy(*POLL).agg(F.max("batch").alias("_landed"))
        same_poll = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in POLL])
        done = [F.max(F.when(scope.covered(), F.col("batch"))) for scope in scopes]
        # With several scopes, the one collected longest ago decides; none may be missing.
        oldest = F.when(reduce(Column.__and__, [d.isNotNull() for d in done]), F.array_min(F.array(*done))).alias("_done")
        collected = self._collected().groupBy(*[F.col(c).alias(f"_{c}") for c in POLL]).agg(oldest)
        return newest.join(collected, same_poll & (F.col("_done") >= F.col("_landed")), "left_anti").select(*POLL)

    def _next_run(self) -> int:
        """A number that no run has used in any table, stopped runs included."""
        versions, batches = (self.history_root, self.usage_root), (self.log_root, self.collected_root, self.landed_root, self.withdrawn_root)
        return max(store.next_number(self.spark, root, kind) for root, kind in (
            *((root, "v") for root in versions), *((root, "batch") for root in batches),
            *((f"{self.raw_root}/{table}", "batch") for table in INDEX_TABLES),
        ))

    def merge(self, cat: Captures, selector: str | None = "ALL", databases: Iterable[str] | None = None) -> DataFrame:
        """Collect the captures of ``cat`` for one selector and return the new history version."""
        return self.collect(cat, [Scope(resolve_index_types(selector), None if databases is None else tuple(sorted(set(databases))))])

    def collect(self, cat: Captures, scopes: list[Scope]) -> DataFrame:
        """Collect the captures of ``cat`` for all ``scopes`` and return the new history version.

        Any order, split or repetition of the captures, and any order of
        narrower and wider collections, ends in the same history. A wider scope
        also takes in captures that landed earlier; a narrower one removes nothing.
        """
        version, run = store.latest_version(self.spark, self.history_root), self._next_run()
        self._land(cat, run)
        polls = self.spark.read.schema(POLL_SCHEMA).parquet(store.write_batch(self._open_polls(scopes), f"{self.root}/open_polls", run))
        runs = self._runs(polls)
        # The catalog tables stay where they are: the polls, two short columns, go to them.
        frames = {table: semi_null_safe(self._raw(table, runs), F.broadcast(polls), POLL) for table in INDEX_TABLES}
        named = None if any(scope.databases is None for scope in scopes) else sorted({name for scope in scopes for name in scope.databases})
        types = ",".join(sorted({name for scope in scopes for name in scope.types}))
        rows = index_snapshot(Captures(self.spark, frames=frames), types, named).where(in_scope(scopes))
        store.write_weekly_batch(rows, self.log_root, run, ["database_id", "object_id", "index_id", "partition_number", "captured_at"])
        # Written last: only now do the new rows replace older ones of the same polls.
        store.write_batch(polls.select(*POLL, F.inline(F.array(*[scope.columns() for scope in scopes]))), self.collected_root, run)
        path = self._fold(version, run)
        return self.spark.read.parquet(path)

    def import_history(self, rows: DataFrame) -> DataFrame:
        """Keep history rows that servers had stored by themselves, marked as imported, and return all of them.

        A row counts once per server and history id, so importing an export again adds nothing.
        """
        root, schema = f"{self.root}/imported_history", T.StructType([*SIDE_TABLES["stored_index_metrics"].fields, T.StructField("imported", T.BooleanType())])
        key = ["server_id", "captured_at", "history_id"]
        fresh = anti_null_safe(rows, store.read_batches(self.spark, root, schema), key)
        store.write_batch(fresh.withColumn("imported", F.lit(True)), root, store.next_number(self.spark, root, "batch"))
        return store.read_batches(self.spark, root, schema)

    def withdraw(self, spans: Iterable[tuple[str, dt.datetime, dt.datetime]]) -> DataFrame:
        """Take the polls of each (server, since, before) out of the history and return its new version.

        Only epochs that meet a span are folded again. If a run stops after
        the spans were written, the next run of any kind works them in.
        """
        version, run = store.latest_version(self.spark, self.history_root), self._next_run()
        store.write_batch(self.spark.createDataFrame(list(spans), WITHDRAWN_SCHEMA).coalesce(1), self.withdrawn_root, run)
        return self.spark.read.parquet(self._fold(version, run))

    def compact_usage(self, days: int = 30) -> DataFrame:
        """Bring the stored usage log up to date, thin it, and return its new version.

        Polls collected since the last version join its rows. A server with polls withdrawn since
        then starts again from the snapshot log, as its thinned rows may lack their neighbours.
        Readers keep the last version until the new one is complete.
        """
        version, run = store.latest_version(self.spark, self.usage_root), self._next_run()
        if version is None:
            log = activity.usage_log(self.snapshot_log())
        else:
            collected = self._collected().where(F.col("batch") > version[0]).select(*POLL).distinct()
            spans = store.read_batches(self.spark, self.withdrawn_root, WITHDRAWN_SCHEMA, numbers=range(version[0] + 1, run))
            servers = [row.server_id for row in spans.select("server_id").distinct().collect()]
            again = F.col("server_id").isin(servers)
            stored = self.spark.read.parquet(version[1]).where(~again).select(*activity.USAGE_LOG_COLUMNS)
            log = anti_null_safe(stored, collected, POLL).unionByName(
                activity.usage_log(semi_null_safe(self.snapshot_log(store.capture_dates(collected)), collected, POLL).where(~again))
            )
            if servers:
                log = log.unionByName(activity.usage_log(self.snapshot_log().where(again)))
        latest = self.captures().instance_polls.groupBy("server_id").agg(F.max("captured_at").alias("latest"))
        return self.spark.read.parquet(store.write_version(activity.thin_usage_log(log, latest, days), self.usage_root, number=run))

    def _fold(self, version: tuple[int, str] | None, run: int) -> str:
        """Work the polls collected or withdrawn since ``version`` into the next history version."""
        if version is None:
            rows = hist.fold_index_history(self.snapshot_log())
        else:
            folded, history = version[0], self.spark.read.parquet(version[1]).select(*INDEX_HISTORY_COLUMNS)
            collected = self._collected()
            fresh = collected.where(F.col("batch") > folded).select(*POLL).distinct()
            again = semi_null_safe(fresh, collected.where(F.col("batch") <= folded), POLL)
            dates = store.capture_dates(fresh)
            refolded = semi_null_safe(self._log(dates), again, POLL).select(*EPOCH).distinct()
            since = range(folded + 1, run + 1)
            withdrawn = bool(store.committed_batches(self.spark, self.withdrawn_root, since))
            if withdrawn:
                spans = store.read_batches(self.spark, self.withdrawn_root, WITHDRAWN_SCHEMA, numbers=since).withColumnRenamed("server_id", "_server_id")
                met = _within_span(F.col("date_initially_checked"), F.col("date_last_checked"))
                refolded = refolded.unionByName(history.join(spans, met, "left_semi").select(*EPOCH)).distinct()
            kept = anti_null_safe(history, refolded, EPOCH)
            added = anti_null_safe(semi_null_safe(self.snapshot_log(dates), fresh, POLL), refolded, EPOCH)
            # Epochs that the new polls do not touch pass through without a shuffle.
            touched = added.select(*EPOCH).distinct()
            merged = hist.merge_index_history(semi_null_safe(kept, touched, EPOCH), added)
            rows = anti_null_safe(kept, touched, EPOCH).unionByName(merged)
            span = semi_null_safe(history, refolded, EPOCH).agg(F.min("date_initially_checked"), F.max("date_last_checked")).first()
            if withdrawn or not again.isEmpty():
                rows = rows.unionByName(hist.fold_index_history(semi_null_safe(self.snapshot_log(dates_over(*span, dates)), refolded, EPOCH)))
        return store.write_version(rows.select(*INDEX_HISTORY_COLUMNS), self.history_root, ["server_id", "started_at"], run)


def dates_over(first: dt.datetime | None, last: dt.datetime | None, dates: list[dt.date | None]) -> list[dt.date | None]:
    """``dates`` and every date from ``first`` to ``last``."""
    days = (last.date() - first.date()).days + 1 if first and last else 0
    return list({*dates, *(first.date() + dt.timedelta(day) for day in range(days))})


class FileWarehouse:
    """Append-only file history stored as committed batches under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.history_root = f"{root.rstrip('/')}/file_history"
        self.withdrawn_root = withdrawn_folder(root)

    def history(self, dates: list[dt.date | None] | None = None) -> DataFrame:
        return not_withdrawn(store.read_batches(self.spark, self.history_root, FILE_HISTORY_SCHEMA, dates), self.withdrawn_root)

    def collect(self, cat: Captures, databases: Iterable[str] | None = None) -> DataFrame:
        """Append the file rows of ``cat`` that are not stored yet, and return the history.

        A file's row counts as stored once per capture, so reruns and re-sent
        polls add nothing. Of the stored rows, only those of the same capture dates are read.
        """
        stored = self.history(store.capture_dates(cat.raw("database_file_stats")))
        rows = files.append_file_history(stored, not_withdrawn(files.file_snapshot(cat, databases), self.withdrawn_root))
        store.write_dated_batch(rows, self.history_root, store.next_number(self.spark, self.history_root, "batch"))
        return self.history()
