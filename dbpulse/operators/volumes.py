"""Storage volumes: when they fill up, and whether their files have room to grow.

Volumes nest (``E:\\`` holds the mount point ``E:\\Data\\``), so a file lies on the
volume with the longest mount point that begins its path. Paths are cut to the lengths
that mount points of their server have, which leaves an equality join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.functions.times import micros_between
from dbpulse.operators.files import FILE, FILE_AT, file_capacity_forecast, least_squares
from dbpulse.operators.monitoring import latest_per

VOLUME = ["server_id", "volume_mount_point"]
BYTES_PER_MB = 1_048_576


def volumes_of_files(files: DataFrame, volumes: DataFrame) -> DataFrame:
    """The volume of each file of ``files``; files on none of ``volumes`` get no row."""
    mounts = volumes.select(*VOLUME).distinct()
    lengths = mounts.groupBy("server_id").agg(F.collect_set(F.length("volume_mount_point")).alias("lengths"))
    beginnings = files.join(lengths, "server_id").select(*FILE, "file_location", F.explode("lengths").alias("length"))
    beginnings = beginnings.where(F.length("file_location") >= F.col("length"))
    cut = beginnings.select(*FILE, F.left("file_location", F.col("length")).alias("volume_mount_point"), "length")
    return cut.join(mounts, VOLUME).groupBy(*FILE).agg(F.max_by("volume_mount_point", "length").alias("volume_mount_point"))


def disk_full_forecast(volume_stats: DataFrame, file_history: DataFrame, days: int = 30) -> DataFrame:
    """When each volume will be full at the pace of its last ``days``, and the files it holds.

    The slope is that of used space, so enlarging a disk does not bend it.
    """
    last = volume_stats.groupBy("server_id").agg(F.max("captured_at").alias("last"))
    recent = volume_stats.join(last, "server_id").where(F.col("captured_at") > F.col("last") - F.make_dt_interval(F.lit(days)))
    now = recent.where(F.col("captured_at") == F.col("last")).select(
        *VOLUME, (F.col("total_bytes") / BYTES_PER_MB).alias("total_mb"), (F.col("available_bytes") / BYTES_PER_MB).alias("available_mb")
    )
    points = recent.select(
        *VOLUME, micros_between(F.col("last"), F.col("captured_at")).alias("x"),
        # Whole bytes; the division by MB comes after the exact sums.
        (F.col("total_bytes") - F.col("available_bytes")).cast("decimal(20,0)").alias("y"),
        (F.col("available_bytes") / BYTES_PER_MB).alias("free"),
    )
    slopes = least_squares(points, VOLUME, "x", "y", "free", per_mb=1).select(
        *VOLUME, (F.col("slope_mb_per_day") / BYTES_PER_MB).alias("slope_mb_per_day")
    )
    files = latest_per(file_history, ["server_id"])
    held = files.join(volumes_of_files(files, now), FILE).groupBy(*VOLUME).agg(
        F.count(F.lit(1)).alias("files"), F.sum("current_size_mb").cast("decimal(18,2)").alias("files_mb")
    )
    slope = F.col("slope_mb_per_day")
    return now.join(slopes, VOLUME, "left").join(held, VOLUME, "left").select(
        *VOLUME, "total_mb", "available_mb", slope, F.when(slope > 0, F.col("available_mb") / slope).alias("days_to_full"),
        F.coalesce("files", F.lit(0).cast("bigint")).alias("files"), F.coalesce("files_mb", F.lit(0).cast("decimal(18,2)")).alias("files_mb"),
    )


def file_growth_plan(
    file_history: DataFrame, database_file_stats: DataFrame, volume_stats: DataFrame, as_of: dt.datetime | Column, days: int = 30
) -> DataFrame:
    """How much to grow each file so that it needs no autogrowth for ``days``, and whether its volume has room.

    A file grows to its maximum size at most. ``fits`` compares all planned
    growth of a volume with its free space.
    """
    need = F.col("slope_mb_per_day") * days - F.col("latest_free_mb").cast("double")
    needed = file_capacity_forecast(file_history, as_of, days).select(*FILE, need.alias("needed_mb")).where("needed_mb >= 1")
    files = latest_per(file_history, ["server_id"]).select(*FILE_AT, "database_name", "file_name", "file_location")
    limits = database_file_stats.select(*FILE_AT, "max_size", "size_pages")
    room = F.greatest((F.col("max_size") - F.col("size_pages")) / 128, F.lit(0.0))
    planned = files.join(needed, FILE).join(limits, FILE_AT).withColumn(
        "grow_mb", F.when(F.col("max_size") > 0, F.least("needed_mb", room)).otherwise(F.col("needed_mb"))
    )
    volumes = latest_per(volume_stats, ["server_id"]).select(*VOLUME, (F.col("available_bytes") / BYTES_PER_MB).alias("available_mb"))
    placed = planned.join(volumes_of_files(planned, volumes), FILE, "left").join(volumes, VOLUME, "left")
    total = F.sum("grow_mb").over(Window.partitionBy(*VOLUME))
    return placed.select(
        *FILE, "database_name", "file_name", "needed_mb", "grow_mb", "volume_mount_point", "available_mb", (total <= F.col("available_mb")).alias("fits")
    )
