"""Capture exports arriving as file streams.

Each capture table is a Parquet file stream under ``<root>/<table>/``. The
streams of one job are unioned into one that carries only table names and file
paths, so one query, one checkpoint and one ``foreachBatch`` handle them
together. A micro-batch then reads its new files as ordinary tables, each under
its own schema, and scans only the columns it uses.

Everything a micro-batch writes goes to folders named by its batch id and
is overwritten if the batch is replayed after a failure, so a restart from
the checkpoint neither loses nor doubles anything.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.functions.times import local_time
from dbpulse.plans import store
from dbpulse.schemas import CAPTURE_TABLES

BATCH = "_batch"


# Most Parquet bytes of each table in one micro-batch. A batch has a fixed cost, so its
# share of the arrivals must not depend on how many files an export was written in.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, root: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The table name and file path of every row that arrives for one capture table."""
    reader = spark.readStream.schema(CAPTURE_TABLES[table]).option("recursiveFileLookup", "true")
    rows = reader.option("maxBytesPerTrigger", batch_bytes).parquet(f"{root.rstrip('/')}/{table}")
    return rows.select(F.lit(table).alias("table"), F.col("_metadata.file_path").alias("file"))


def read_files(spark: SparkSession, table: str, files: Iterable[str]) -> DataFrame:
    """Rows of ``table`` in ``files``, given as the URIs that Spark reports."""
    # A reader takes plain paths, in which pattern characters have to be escaped.
    paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(file)) for file in files]
    return spark.read.schema(CAPTURE_TABLES[table]).option("recursiveFileLookup", "true").parquet(*paths)


def run_stream(
    spark: SparkSession,
    root: str,
    tables: Iterable[str],
    checkpoint: str,
    on_batch: Callable[[dict[str, DataFrame], int], None],
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Process everything that has arrived under ``root`` (``availableNow``) and stop.

    ``on_batch`` gets the new rows of each table that has any. A micro-batch
    takes all new files, up to ``batch_bytes`` of each table. Run it on a
    schedule, or with a processing-time trigger, for a continuous feed; the
    checkpoint makes every run resume where the last one stopped.
    """

    def read_batch(arrived: DataFrame, batch_id: int) -> None:
        files: dict[str, list[str]] = {}
        for row in arrived.distinct().collect():
            files.setdefault(row.table, []).append(row.file)
        if files:
            on_batch({table: read_files(spark, table, sorted(found)) for table, found in files.items()}, batch_id)

    query = (
        reduce(DataFrame.unionByName, [file_stream(spark, root, t, batch_bytes) for t in tables])
        .writeStream.foreachBatch(read_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def land_batch(batch: dict[str, DataFrame], raw_root: str, batch_id: int) -> dict[str, DataFrame]:
    """Store a micro-batch's rows of each table under ``<raw_root>/<table>/batch=<id>``, and return them from there."""

    def land(table: str) -> DataFrame:
        path, rows = f"{raw_root}/{table}/batch={batch_id}", batch[table]
        rows.write.mode("overwrite").parquet(path)
        return rows.sparkSession.read.schema(CAPTURE_TABLES[table]).option("recursiveFileLookup", "true").parquet(path)

    # Most tables are small: written side by side, they fill the cluster.
    with ThreadPoolExecutor(len(batch)) as pool:
        return dict(zip(batch, pool.map(land, batch), strict=True))


def capture_span(polls: DataFrame) -> Column:
    """Whether a row was captured between the first and the last of ``polls``, or has no capture time."""
    first, last = polls.agg(F.min("captured_at"), F.max("captured_at")).first()
    unknown = F.col("captured_at").isNull()
    return unknown if first is None else unknown | F.col("captured_at").between(local_time(first), local_time(last))


def landed(spark: SparkSession, raw_root: str, tables: Iterable[str], polls: DataFrame | None = None) -> dict[str, DataFrame]:
    """Landed rows of each table so far, limited to ``polls`` (server_id, captured_at) when given.

    The time span of ``polls`` reaches the scan, which skips files of other
    times by their statistics before the rows are matched.
    """
    frames = {table: store.read_batches(spark, f"{raw_root}/{table}", CAPTURE_TABLES[table]) for table in tables}
    if polls is None:
        return frames
    span = capture_span(polls)
    return {table: semi_null_safe(rows.where(span), F.broadcast(polls), ["server_id", "captured_at"]) for table, rows in frames.items()}


def touched_polls(*tables: DataFrame) -> DataFrame:
    """Distinct (server_id, captured_at) with rows in one of ``tables``."""
    return reduce(DataFrame.unionByName, [rows.select("server_id", "captured_at").distinct() for rows in tables]).distinct()


def semi_null_safe(df: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``columns`` equal (nulls equal) a row of ``keys``."""
    k = keys.select(*columns).distinct().alias("k")
    cond = reduce(lambda a, b: a & b, [F.col(f"d.{c}").eqNullSafe(F.col(f"k.{c}")) for c in columns])
    return df.alias("d").join(k, cond, "left_semi")


def anti_null_safe(df: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``columns`` equal (nulls equal) no row of ``keys``."""
    k = keys.select(*columns).distinct().alias("k")
    cond = reduce(lambda a, b: a & b, [F.col(f"d.{c}").eqNullSafe(F.col(f"k.{c}")) for c in columns])
    return df.alias("d").join(k, cond, "left_anti")


def latest_per_poll(log: DataFrame, poll: list[str]) -> DataFrame:
    """Rows of a batch-stamped log written by the latest batch that touched each poll."""
    newest = log.groupBy(*poll).agg(F.max(BATCH).alias(BATCH))
    return semi_null_safe(log, F.broadcast(newest), [*poll, BATCH])
