"""Versioned Parquet tables on a shared file system.

Plain Parquet has no MERGE, so a table that is rewritten (index history) is
kept as numbered versions ``<root>/v=<n>``; a version counts once Spark's
committer has written its ``_SUCCESS`` marker. Readers take the newest
committed version and writers always write the next number, so a reader is
never disturbed and a stopped job leaves only an uncommitted folder that is
ignored. Append-only tables (snapshot log, file history) are kept as committed
batch folders ``<root>/batch=<n>`` read together.

Listing goes through the Hadoop file system of the session, so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

DATE_PARTITION = "capture_date"
_NUMBERED = re.compile(r"^(v|batch)=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _numbered(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str, bool]]:
    """(number, path, committed) of the numbered sub-folders of ``root``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if not status.isDirectory():
            continue
        name = status.getPath().getName()
        m = _NUMBERED.match(name)
        if not m or m.group(1) != prefix:
            continue
        sub = status.getPath().toString()
        committed = bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sub + "/_SUCCESS")))
        out.append((int(m.group(2)), sub, committed))
    return sorted(out)


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(number, path) of the committed versions of a versioned table, oldest first."""
    return [(n, p) for n, p, ok in _numbered(spark, root, "v") if ok]


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    committed = committed_versions(spark, root)
    return committed[-1] if committed else None


def next_number(spark: SparkSession, root: str, prefix: str) -> int:
    found = _numbered(spark, root, prefix)
    return (found[-1][0] + 1) if found else 1


def read_latest(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest committed version of a versioned table, or None."""
    found = latest_version(spark, root)
    if found is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(found[1])


def write_version(df: DataFrame, root: str, sort_by: list[str] | None = None, number: int | None = None) -> str:
    """Write ``df`` as version ``number`` of ``root``, by default the next, and return its path."""
    path = f"{root.rstrip('/')}/v={number or next_number(df.sparkSession, root, 'v')}"
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(path)
    return path


def committed_batches(spark: SparkSession, root: str, numbers: Collection[int] | None = None) -> list[str]:
    """Paths of the committed batches, or of those among ``numbers``."""
    return [p for n, p, ok in _numbered(spark, root, "batch") if ok and (numbers is None or n in numbers)]


def batch_numbers(spark: SparkSession, root: str) -> set[int]:
    """The numbers of the committed batches."""
    return {n for n, _, ok in _numbered(spark, root, "batch") if ok}


def capture_dates(*tables: DataFrame) -> list[dt.date | None]:
    """The calendar dates on which the rows of ``tables`` were captured."""
    days = [table.select(F.to_date("captured_at").alias("day")) for table in tables]
    return [row.day for row in reduce(DataFrame.unionByName, days).distinct().collect()]


def read_batches(
    spark: SparkSession,
    root: str,
    schema: StructType,
    dates: list[dt.date | None] | None = None,
    numbers: Collection[int] | None = None,
) -> DataFrame:
    """Committed batches of an append-only table (empty when none).

    ``numbers`` limits the scan to those batches, and ``dates`` to rows captured
    then, in a table partitioned by capture date or by week.
    """
    paths = committed_batches(spark, root, numbers)
    if not paths:
        return spark.createDataFrame([], schema)
    partition = [] if dates is None else [StructField(DATE_PARTITION, DateType())]
    rows = spark.read.schema(StructType([*schema.fields, *partition])).option("basePath", root).parquet(*paths)
    if dates is not None:
        days = sorted({day for day in dates if day is not None})
        # A folder is named after its date or after the Monday of its week.
        folders = sorted({*days, *(day - dt.timedelta(day.weekday()) for day in days)})
        known = F.col(DATE_PARTITION).isin(folders) & F.to_date("captured_at").isin(days)
        if days:
            # Files of other days in the same week are skipped by their statistics.
            first, end = (F.lit(day).cast("timestamp_ntz") for day in (days[0], days[-1] + dt.timedelta(1)))
            known = known & (F.col("captured_at") >= first) & (F.col("captured_at") < end)
        rows = rows.where(known | F.col(DATE_PARTITION).isNull() if None in dates else known)
    return rows.select(*schema.fieldNames())


def write_dated_batch(df: DataFrame, root: str, number: int) -> str:
    """Write ``df`` as batch ``number``, partitioned by capture date."""
    return write_batch(df.withColumn(DATE_PARTITION, F.to_date("captured_at")), root, number, [DATE_PARTITION])


def write_weekly_batch(df: DataFrame, root: str, number: int, sort_by: list[str]) -> str:
    """Write ``df`` as batch ``number`` in one folder per calendar week, named after its Monday.

    Every task writes its own rows, sorted, and nothing is shuffled. Rows that stand
    together in a task, such as the captures of one index, thus stay together in its files.
    """
    path = f"{root.rstrip('/')}/batch={number}"
    rows = df.withColumn(DATE_PARTITION, F.trunc(F.to_date("captured_at"), "week"))
    rows.sortWithinPartitions(DATE_PARTITION, *sort_by).write.mode("errorifexists").partitionBy(DATE_PARTITION).parquet(path)
    return path


def append_batch(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new committed batch folder of an append-only table."""
    return write_batch(df, root, next_number(df.sparkSession, root, "batch"), partition_by)


def write_batch(df: DataFrame, root: str, number: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as batch ``number``, which may not exist yet."""
    path = f"{root.rstrip('/')}/batch={number}"
    if partition_by:
        # Rows of one partition value go to few tasks (few files per folder);
        # adaptive execution splits a value that is too big for one task.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
