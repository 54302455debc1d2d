"""File collection jobs and capacity reports, each a function of a capture export folder.

``collect_file_metrics`` appends every capture's file rows to an append-only
file history partitioned by capture date; a (file, capture) already stored is
never added again, so reruns and re-sent polls add nothing twice. Reports
read the history that the same plan builds from the captures.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.operators import files, forecast, volumes
from dbpulse.plans.warehouse import FileWarehouse
from dbpulse.schemas import FILE_HISTORY_COLUMNS
from dbpulse.session import work_folder
from dbpulse.sources.captures import Captures, capture_midpoint, latest_capture, load_captures


def file_history_of(cat: Captures, databases: Iterable[str] | None = None) -> DataFrame:
    """File history of every capture in ``cat``, computed in-plan."""
    return files.file_snapshot(cat, databases).select(*FILE_HISTORY_COLUMNS)


def _history(spark: SparkSession, source: str, warehouse: str | None) -> DataFrame:
    """The stored file history of ``warehouse`` when given, else that of the export folder."""
    return file_history_of(load_captures(spark, source)) if warehouse is None else FileWarehouse(spark, warehouse).history()


def collect_file_metrics(
    spark: SparkSession, source: str, warehouse: str | None = None, databases: Iterable[str] | None = None
) -> DataFrame:
    """Append every capture's file space rows to stored file history; returns the history."""
    wh = FileWarehouse(spark, warehouse or work_folder(spark, "file-warehouse"))
    return wh.collect(load_captures(spark, source), databases)


def collect_file_metrics_one_database(
    spark: SparkSession, source: str, database: str = "master", warehouse: str | None = None
) -> DataFrame:
    """Collect file history of one named database (exact name; system databases allowed)."""
    return collect_file_metrics(spark, source, warehouse, [database])


def append_file_history(
    spark: SparkSession, source: str, cutoff: dt.datetime | Column | None = None, warehouse: str | None = None
) -> DataFrame:
    """History from captures before ``cutoff`` (by default the midpoint of the polled span), then the later ones appended."""
    wh = FileWarehouse(spark, warehouse or work_folder(spark, "file-warehouse"))
    cut = cutoff if cutoff is not None else capture_midpoint(load_captures(spark, source))
    wh.collect(load_captures(spark, source, before=cut))
    return wh.collect(load_captures(spark, source, since=cut))


def file_space(spark: SparkSession, source: str) -> DataFrame:
    return files.file_space(load_captures(spark, source).database_file_stats)


def file_autogrowth(spark: SparkSession, source: str) -> DataFrame:
    return files.file_autogrowth(load_captures(spark, source).database_file_stats)


def file_snapshot(spark: SparkSession, source: str) -> DataFrame:
    return files.file_snapshot(load_captures(spark, source))


def current_file_sizes(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return files.current_file_sizes(_history(spark, source, warehouse))


def file_growth(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return files.file_growth(_history(spark, source, warehouse))


def low_free_space_files(spark: SparkSession, source: str, percent: float = 10, warehouse: str | None = None) -> DataFrame:
    return files.low_free_space_files(_history(spark, source, warehouse), percent)


def file_capacity_forecast(spark: SparkSession, source: str, as_of: dt.datetime | Column | None = None, days: int = 30, warehouse: str | None = None) -> DataFrame:
    cat = load_captures(spark, source)
    return files.file_capacity_forecast(_history(spark, source, warehouse), as_of if as_of is not None else latest_capture(cat), days)


def database_space_history(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return files.database_space_history(_history(spark, source, warehouse))


def volume_space_summary(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return files.volume_space_summary(_history(spark, source, warehouse))


def autogrowth_setting_changes(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return files.autogrowth_setting_changes(_history(spark, source, warehouse))


def autogrowth_events(
    spark: SparkSession, source: str, start: dt.datetime | Column | None = None, end: dt.datetime | Column | None = None, warehouse: str | None = None
) -> DataFrame:
    """Growth events per file in [start, end]; defaults to the last 30 days of captures."""
    cat = load_captures(spark, source)
    last = end if end is not None else latest_capture(cat)
    first = start if start is not None else last - F.make_dt_interval(F.lit(30))
    return files.autogrowth_events(_history(spark, source, warehouse), first, last)


def database_capacity_forecast(
    spark: SparkSession, source: str, as_of: dt.datetime | Column | None = None, days: int = 30, warehouse: str | None = None
) -> DataFrame:
    cat = load_captures(spark, source)
    return files.database_capacity_forecast(_history(spark, source, warehouse), as_of if as_of is not None else latest_capture(cat), days)


def file_path_mismatches(spark: SparkSession, source: str) -> DataFrame:
    cat = load_captures(spark, source)
    return files.file_path_mismatches(cat.database_file_stats, cat.master_file_paths)


def file_growth_learned_forecast(spark: SparkSession, source: str, horizon_days: int = 28, warehouse: str | None = None) -> DataFrame:
    """Daily used-space forecast per file, trend plus weekday pattern, four weeks ahead."""
    return forecast.file_growth_learned_forecast(_history(spark, source, warehouse), horizon_days)


def free_space_alerts(spark: SparkSession, source: str, percent: float = 10, warehouse: str | None = None) -> DataFrame:
    """Each capture where a file's percent free fell below ``percent``."""
    return files.free_space_alerts(_history(spark, source, warehouse), percent)


def disk_full_forecast(spark: SparkSession, source: str, days: int = 30, warehouse: str | None = None) -> DataFrame:
    """When each storage volume will be full, and how much of it the database files take."""
    return volumes.disk_full_forecast(load_captures(spark, source).volume_stats, _history(spark, source, warehouse), days)


def file_growth_plan(spark: SparkSession, source: str, days: int = 30, warehouse: str | None = None) -> DataFrame:
    """How much to grow each file now to spare it autogrowth for ``days``, and whether its volume has room."""
    cat = load_captures(spark, source)
    latest = cat.raw("database_file_stats").select(F.max("captured_at")).scalar()
    return volumes.file_growth_plan(_history(spark, source, warehouse), cat.database_file_stats, cat.volume_stats, latest, days)
