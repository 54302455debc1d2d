"""Reading capture exports.

Each export table is read under its declared schema (``schemas.READABLE_TABLES``)
from Parquet, CSV or JSON. ``Captures`` bundles the tables of one export
folder; its tables are de-duplicated on their row keys, because re-sent polls
repeat rows as exact copies and late polls can arrive twice. De-duplicating
is one hash aggregation per table with a map-side partial stage, so copies
collapse before the shuffle.

Filters on ``captured_at`` and ``landed_at`` are applied before the
de-duplication so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.functions.times import local_time
from dbpulse.schemas import KEYS, READABLE_TABLES
from dbpulse.session import CO_PARTITION

Bound = "dt.datetime | Column | None"

# Catalog tables whose rows belong to one table of one database. They are shuffled
# once, on this grain, when copies collapse; the per-index aggregations and joins
# that follow group on supersets of it and reuse that partitioning instead of
# shuffling again. All captures of an index meet in one task, so folding them into
# history leaves one row per epoch before anything moves again.
TABLE_GRAIN = ("server_id", "database_id", "object_id")
TABLE_GRAIN_TABLES = (
    "object_list", "index_list", "index_column_list", "partition_list", "partition_pages", "index_usage_counters",
)


def table_path(path: str, table: str, fmt: str = "parquet") -> str:
    ext = {"parquet": "parquet", "csv": "csv", "json": "json"}[fmt]
    return f"{path.rstrip('/')}/{table}.{ext}"


def read_captures(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "parquet",
    since: Bound = None,
    until: Bound = None,
    landed_by: Bound = None,
    before: Bound = None,
) -> DataFrame:
    """Scan one captured table under its declared schema.

    ``since``/``until`` bound ``captured_at`` (inclusive), ``before`` bounds it
    exclusively, and ``landed_by`` keeps rows that had landed by that moment.
    A bound is a Python datetime or a timestamp Column (e.g. a scalar subquery).
    """
    schema = READABLE_TABLES[table]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "FAILFAST")
    elif fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    df = reader.format(fmt).load(table_path(path, table, fmt))
    return bounded(df, since, until, landed_by, before)


def bounded(df: DataFrame, since: Bound = None, until: Bound = None, landed_by: Bound = None, before: Bound = None) -> DataFrame:
    """Apply capture-time and landing-time bounds to a capture table."""
    if since is not None:
        df = df.filter(F.col("captured_at") >= local_time(since))
    if until is not None:
        df = df.filter(F.col("captured_at") <= local_time(until))
    if before is not None:
        df = df.filter(F.col("captured_at") < local_time(before))
    if landed_by is not None:
        df = df.filter(F.col("landed_at") <= local_time(landed_by))
    return df


def dedupe(df: DataFrame, table: str) -> DataFrame:
    """One row per row key of ``table`` (copies of a re-sent poll collapse).

    Should two rows of one key ever differ, the later landing wins. Each
    column is its own ``max_by`` aggregate, so columns a query never uses
    drop out of the plan and out of the Parquet scan.
    """
    keys = list(KEYS[table])
    others = [c for c in df.columns if c not in keys]
    if table in TABLE_GRAIN_TABLES:
        # Without this setting, every join would shuffle both of its sides again.
        df.sparkSession.conf.set(CO_PARTITION, "false")
        df = df.repartition(*TABLE_GRAIN)
    latest = [F.max_by(c, "landed_at").alias(c) for c in others if c != "landed_at"]
    return df.groupBy(*keys).agg(F.max("landed_at").alias("landed_at"), *latest).select(*df.columns)


@dataclass
class Captures:
    """The capture tables of one export folder, de-duplicated and cached per run.

    ``raw`` gives a table as landed; attribute access gives the de-duplicated
    table. Tables can also be supplied directly (``frames``), which is how
    tests and the streaming jobs feed assembled batches.
    """

    spark: SparkSession
    path: str | None = None
    fmt: str = "parquet"
    since: dt.datetime | Column | None = None
    until: dt.datetime | Column | None = None
    landed_by: dt.datetime | Column | None = None
    before: dt.datetime | Column | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    _deduped: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def raw(self, table: str) -> DataFrame:
        if table in self.frames:
            return bounded(self.frames[table], self.since, self.until, self.landed_by, self.before)
        if self.path is None:
            raise KeyError(f"no source for table {table}")
        return read_captures(
            self.spark, self.path, table, self.fmt, self.since, self.until, self.landed_by, self.before
        )

    def table(self, table: str) -> DataFrame:
        if table not in self._deduped:
            self._deduped[table] = dedupe(self.raw(table), table)
        return self._deduped[table]

    def __getattr__(self, name: str) -> DataFrame:
        if name in READABLE_TABLES:
            return self.table(name)
        raise AttributeError(name)


def load_captures(spark: SparkSession, path: str, fmt: str = "parquet", **bounds) -> Captures:
    """The bundle of all capture tables under ``path``."""
    return Captures(spark, path=path, fmt=fmt, **bounds)


def latest_capture(cat: Captures) -> Column:
    """The latest capture time in the bundle's instance polls, as a scalar subquery."""
    return cat.raw("instance_polls").select(F.max("captured_at")).scalar()


def capture_midpoint(cat: Captures) -> Column:
    """The middle of the polled span (between the first and last capture), as a scalar subquery."""
    polls = cat.raw("instance_polls")
    first, last = F.min("captured_at"), F.max("captured_at")
    return polls.select(first + (last - first) / 2).scalar()
