"""Database file space: per-capture measures, file history and capacity analyses.

File history is an append-only time series, one row per file per capture.
Analyses over it are windows partitioned by file (a few hundred captures
each) or aggregations by file or database, so no single task ever holds more
than one file's series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.functions.space import autogrowth_label, file_space_columns, with_unit
from dbpulse.functions.times import local_time, micros_between
from dbpulse.operators.scope import select_databases
from dbpulse.schemas import FILE_HISTORY_COLUMNS
from dbpulse.sources.captures import Captures

FILE = ["server_id", "database_id", "file_id"]
FILE_AT = ["server_id", "captured_at", "database_id", "file_id"]


def _zero_mb() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def file_space(database_file_stats: DataFrame) -> DataFrame:
    """Size, used and free MB and percentages of each file at each capture."""
    cols = file_space_columns(F.col("size_pages"), F.col("used_pages"))
    return database_file_stats.select(*FILE_AT, *[c.alias(n) for n, c in cols.items()])


def file_autogrowth(database_file_stats: DataFrame) -> DataFrame:
    """Autogrowth label of each file at each capture."""
    return database_file_stats.select(
        *FILE_AT,
        autogrowth_label(F.col("is_percent_growth"), F.col("growth"), F.col("max_size")).alias("auto_growth"),
    )


def file_snapshot(
    cat: Captures, only: Iterable[str] | None = None, exclude: Iterable[str] | None = None
) -> DataFrame:
    """One row per file per capture of the selected databases (system databases included).

    The location comes from the server's own file list, because a readable
    replica's database reports the primary's path.
    """
    selected = select_databases(cat.raw("database_list"), "file", only, exclude)
    paths = cat.master_file_paths.select(*FILE_AT, F.col("physical_name").alias("file_location"))
    space = file_space_columns(F.col("size_pages"), F.col("used_pages"))
    return (
        cat.database_file_stats.join(selected, ["server_id", "captured_at", "database_id"], "inner")
        .join(paths, FILE_AT, "inner")
        .select(
            "server_id", "database_id", "database_name", "file_id", "file_name", "file_type",
            "file_location", "current_state", "is_read_only",
            *[c.alias(n) for n, c in space.items()],
            autogrowth_label(F.col("is_percent_growth"), F.col("growth"), F.col("max_size")).alias("auto_growth"),
            "captured_at",
        )
    )


def append_file_history(history: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Rows of ``snapshot`` to append: each (file, capture) not yet stored, once."""
    fresh = snapshot.dropDuplicates(FILE_AT)
    if history is None:
        return fresh.select(*FILE_HISTORY_COLUMNS)
    return fresh.join(history.select(*FILE_AT), FILE_AT, "left_anti").select(*FILE_HISTORY_COLUMNS)


def current_file_sizes(file_history: DataFrame) -> DataFrame:
    """Latest row of every file, measures shown as text with units."""
    latest = file_history.groupBy(*FILE).agg(F.max_by(F.struct(*file_history.columns), "captured_at").alias("r"))
    r = lambda c: F.col(f"r.{c}")
    return latest.select(
        *FILE,
        r("database_name").alias("database_name"),
        r("file_name").alias("file_name"),
        r("file_type").alias("file_type"),
        with_unit(r("current_size_mb"), " MB").alias("current_size"),
        with_unit(r("space_used_mb"), " MB").alias("space_used"),
        with_unit(r("percent_used"), "%").alias("percent_used"),
        with_unit(r("free_space_mb"), " MB").alias("free_space"),
        with_unit(r("percent_free"), "%").alias("percent_free"),
        r("auto_growth").alias("auto_growth"),
        r("captured_at").alias("captured_at"),
    )


def _by_file() -> Window:
    return Window.partitionBy(*FILE).orderBy("captured_at")


def file_growth(file_history: DataFrame) -> DataFrame:
    """Change in size and used MB between consecutive captures of each file."""
    w = _by_file()
    prev = file_history.select(
        *FILE, "captured_at", "current_size_mb", "space_used_mb",
        F.lag("captured_at").over(w).alias("previous_captured_at"),
        F.lag("current_size_mb").over(w).alias("_prev_size"),
        F.lag("space_used_mb").over(w).alias("_prev_used"),
    )
    return prev.filter(F.col("previous_captured_at").isNotNull()).select(
        *FILE, "captured_at", "previous_captured_at", "current_size_mb",
        (F.col("current_size_mb") - F.col("_prev_size")).cast("decimal(18,2)").alias("size_change_mb"),
        (F.col("space_used_mb") - F.col("_prev_used")).cast("decimal(18,2)").alias("used_change_mb"),
        (F.col("current_size_mb") > F.col("_prev_size")).alias("grew"),
    )


def latest_per_file(file_history: DataFrame) -> DataFrame:
    latest = file_history.groupBy(*FILE).agg(F.max_by(F.struct(*file_history.columns), "captured_at").alias("r"))
    return latest.select("r.*")


def low_free_space_files(file_history: DataFrame, percent: float = 10) -> DataFrame:
    """Files whose latest percent free is below ``percent``."""
    return latest_per_file(file_history).filter(F.col("percent_free") < F.lit(percent)).select(
        *FILE, "database_name", "file_name", "file_type", "percent_free", "free_space_mb", "auto_growth", "captured_at"
    )


MICROS_PER_DAY = 86_400_000_000


def least_squares(points: DataFrame, keys: list[str], x: str, y: str, latest_free: str, per_mb: int = 100) -> DataFrame:
    """Least-squares slope of ``y`` (MB) per day of ``x`` (microseconds), per key.

    The centred sums n*Sxy - Sx*Sy and n*Sxx - Sx*Sx are exact integers
    (``decimal(38,0)``, y in units of which ``per_mb`` make a MB), so the sign of the slope is
    exact: a flat series has slope 0, never a rounding residue. Only the
    final ratio is a double. Also returns the free space at the latest point
    and the days until it is used up.
    """
    dec = "decimal(38,0)"
    xi = F.col(x).cast(dec)
    yi = (F.col(y) * per_mb).cast(dec)
    agg = points.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("points"),
        F.sum(xi).alias("_sx"),
        F.sum(yi).alias("_sy"),
        F.sum(xi * xi).alias("_sxx"),
        F.sum(xi * yi).alias("_sxy"),
        F.max_by(F.col(latest_free), F.col(x)).alias("latest_free_mb"),
    )
    n = F.col("points").cast(dec)
    sxx = (n * F.col("_sxx") - F.col("_sx") * F.col("_sx")).cast(dec)
    sxy = (n * F.col("_sxy") - F.col("_sx") * F.col("_sy")).cast(dec)
    fitted = (F.col("points") >= 2) & (sxx > 0)
    slope = F.when(fitted, sxy.cast("double") / sxx.cast("double") * F.lit(MICROS_PER_DAY / per_mb))
    return agg.select(
        *keys, "points", slope.alias("slope_mb_per_day"), "latest_free_mb",
        F.when(fitted & (sxy > 0), F.col("latest_free_mb").cast("double") / slope).alias("days_to_full"),
    )


def file_capacity_forecast(file_history: DataFrame, as_of: dt.datetime | Column, days: int = 30) -> DataFrame:
    """Least-squares growth of used MB per day over (as_of - days, as_of] and days until full."""
    end = local_time(as_of)
    start = end - F.make_dt_interval(F.lit(days))
    points = file_history.filter(
        (F.col("captured_at") > start) & (F.col("captured_at") <= end) & F.col("space_used_mb").isNotNull()
    ).select(*FILE, micros_between(end, F.col("captured_at")).alias("x"), F.col("space_used_mb").alias("y"), "free_space_mb")
    return least_squares(points, FILE, "x", "y", "free_space_mb")


def database_space_history(file_history: DataFrame) -> DataFrame:
    """Data (ROWS) and log (LOG) size and used MB per database per capture."""
    is_data = F.col("file_type") == "ROWS"
    is_log = F.col("file_type") == "LOG"

    def total(cond: Column, col: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(col))), _zero_mb()).cast("decimal(18,2)")

    return file_history.groupBy("server_id", "database_id", "captured_at").agg(
        F.max("database_name").alias("database_name"),
        total(is_data, "current_size_mb").alias("data_size_mb"),
        total(is_data, "space_used_mb").alias("data_used_mb"),
        total(is_log, "current_size_mb").alias("log_size_mb"),
        total(is_log, "space_used_mb").alias("log_used_mb"),
        F.count(F.when((is_data | is_log) & F.col("space_used_mb").isNull(), 1)).cast("bigint").alias("files_without_used"),
    )


def volume_of(path: Column) -> Column:
    """Storage volume of a file path: ``X:``, ``\\\\host\\share`` or ``/first``."""
    drive = F.upper(F.regexp_extract(path, r"^([A-Za-z]:)", 1))
    unc = F.regexp_extract(path, r"^(\\\\[^\\]+\\[^\\]+)", 1)
    unix = F.regexp_extract(path, r"^(/[^/]*)", 1)
    return (
        F.when(drive != "", drive)
        .when(unc != "", unc)
        .when(unix != "", unix)
    )


def volume_space_summary(file_history: DataFrame) -> DataFrame:
    """Files and MB on each volume of each server at the server's latest capture."""
    latest = file_history.groupBy("server_id").agg(F.max("captured_at").alias("captured_at"))
    rows = file_history.join(latest, ["server_id", "captured_at"], "left_semi")
    return rows.groupBy("server_id", volume_of(F.col("file_location")).alias("volume")).agg(
        F.count("*").cast("bigint").alias("files"),
        F.coalesce(F.sum("current_size_mb"), _zero_mb()).cast("decimal(18,2)").alias("size_mb"),
        F.coalesce(F.sum("space_used_mb"), _zero_mb()).cast("decimal(18,2)").alias("used_mb"),
    )


def autogrowth_setting_changes(file_history: DataFrame) -> DataFrame:
    """Each capture whose autogrowth label differs from the file's previous capture."""
    w = _by_file()
    prev = file_history.select(
        *FILE, "captured_at", "auto_growth",
        F.lag("captured_at").over(w).alias("previous_captured_at"),
        F.lag("auto_growth").over(w).alias("old_auto_growth"),
    )
    return prev.filter(
        F.col("previous_captured_at").isNotNull() & ~F.col("auto_growth").eqNullSafe(F.col("old_auto_growth"))
    ).select(*FILE, "captured_at", "previous_captured_at", "old_auto_growth", F.col("auto_growth").alias("new_auto_growth"))


def autogrowth_events(file_history: DataFrame, start: dt.datetime | Column, end: dt.datetime | Column) -> DataFrame:
    """How often and by how much each file grew with captures in [start, end]."""
    grew = file_growth(file_history).filter(
        F.col("grew") & (F.col("captured_at") >= local_time(start)) & (F.col("captured_at") <= local_time(end))
    )
    return grew.groupBy(*FILE).agg(
        F.count("*").cast("bigint").alias("growth_events"),
        F.sum("size_change_mb").cast("decimal(18,2)").alias("grown_mb"),
        F.min("captured_at").alias("first_growth_at"),
        F.max("captured_at").alias("last_growth_at"),
    )


def database_capacity_forecast(file_history: DataFrame, as_of: dt.datetime | Column, days: int = 30) -> DataFrame:
    """As ``file_capacity_forecast`` for each database's data files together."""
    end = local_time(as_of)
    start = end - F.make_dt_interval(F.lit(days))
    per_capture = database_space_history(file_history).filter(
        (F.col("captured_at") > start) & (F.col("captured_at") <= end) & (F.col("files_without_used") == 0)
    )
    points = per_capture.select(
        "server_id", "database_id", micros_between(end, F.col("captured_at")).alias("x"),
        F.col("data_used_mb").alias("y"),
        (F.col("data_size_mb") - F.col("data_used_mb")).cast("decimal(18,2)").alias("free_mb"),
    )
    return least_squares(points, ["server_id", "database_id"], "x", "y", "free_mb")


def file_path_mismatches(database_file_stats: DataFrame, master_file_paths: DataFrame) -> DataFrame:
    """Files whose database reports another path than the server's list, at each server's latest capture."""
    latest = database_file_stats.groupBy("server_id").agg(F.max("captured_at").alias("captured_at"))
    stats = database_file_stats.join(latest, ["server_id", "captured_at"], "left_semi").select(
        *FILE_AT, F.col("physical_name").alias("reported_path")
    )
    paths = master_file_paths.select(*FILE_AT, F.col("physical_name").alias("local_path"))
    return stats.join(paths, FILE_AT, "inner").filter(F.col("reported_path") != F.col("local_path")).select(
        *FILE, "captured_at", "reported_path", "local_path"
    )


def free_space_alerts(file_history: DataFrame, percent: float = 10) -> DataFrame:
    """Captures where a file's percent free fell below ``percent``.

    An alert fires when the value is below the threshold and the file's
    previous capture was at or above it, null, or absent (its first capture).
    """
    w = _by_file()
    threshold = F.lit(percent)
    prev = F.lag("percent_free").over(w)
    return (
        file_history.withColumn("_prev", prev)
        .filter((F.col("percent_free") < threshold) & (F.col("_prev").isNull() | (F.col("_prev") >= threshold)))
        .select(*FILE, "captured_at", "database_name", "file_name", "percent_free", "auto_growth")
    )
