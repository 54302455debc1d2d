"""Learned forecast of file used space: linear trend plus a day-of-week pattern.

The least-squares fit of ``used = a[weekday] + b * day`` needs no solver. The
trend ``b`` comes from days and used space after taking off the mean of their
weekday, and each weekday's mean is then added back. All of it is sums over a
file's points, so Spark aggregates before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE = ["server_id", "database_id", "file_id"]
SUMS = ("n", "x", "y", "xx", "xy")


def _weekday(day: Column) -> Column:
    """Monday = 0, for days counted from 1970-01-01, a Thursday."""
    return F.pmod(day + 3, F.lit(7))


def _slope(xy: Column, xx: Column) -> Column:
    return F.when(xx > 0, xy / xx)


def file_growth_learned_forecast(file_history: DataFrame, horizon_days: int = 28, min_points: int = 14) -> DataFrame:
    """Daily used-space forecast for ``horizon_days`` after each file's latest capture.

    One point per file and capture date (the day's latest capture). A file with
    fewer than ``min_points`` points gets a plain trend, as a weekly
    pattern cannot be told from noise in under two weeks. With points on one day or none, the
    trend is null and so is the forecast.
    """
    day = F.datediff(F.to_date("captured_at"), F.lit("1970-01-01").cast("date"))
    points = file_history.groupBy(*FILE, day.alias("day")).agg(
        F.max_by(F.struct("space_used_mb", "current_size_mb"), "captured_at").alias("p")
    )
    y = F.col("p.space_used_mb").cast("double")
    x = F.when(y.isNotNull(), F.col("day").cast("double"))
    by_weekday = points.groupBy(*FILE, _weekday(F.col("day")).alias("weekday")).agg(
        F.count(x).alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"),
        F.max("day").alias("last_day"),
        F.max_by("p.current_size_mb", "day").cast("double").alias("size"),
    )
    within_xx, within_xy = F.col("xx") - F.col("x") * F.col("x") / F.col("n"), F.col("xy") - F.col("x") * F.col("y") / F.col("n")
    has_points = F.col("n") > 0
    fits = by_weekday.groupBy(*FILE).agg(
        *[F.sum(name).alias(name) for name in SUMS],
        F.sum(F.when(has_points, within_xx)).alias("wxx"),
        F.sum(F.when(has_points, within_xy)).alias("wxy"),
        F.map_from_entries(
            F.collect_list(F.when(has_points, F.struct("weekday", F.struct((F.col("x") / F.col("n")).alias("x"), (F.col("y") / F.col("n")).alias("y")))))
        ).alias("means"),
        F.max_by("size", "last_day").alias("size"),
        F.max("last_day").alias("last_day"),
    )
    fits = fits.withColumn("weekly", (F.col("n") >= min_points) & (F.col("wxx") > 0))
    plain = F.when(F.col("n") > 0, _slope(F.col("xy") - F.col("x") * F.col("y") / F.col("n"), F.col("xx") - F.col("x") * F.col("x") / F.col("n")))
    fits = fits.withColumn("trend", F.when(F.col("weekly"), _slope(F.col("wxy"), F.col("wxx"))).otherwise(plain))

    ahead = fits.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))).withColumn("day", F.col("last_day") + F.col("ahead"))
    overall = F.when(F.col("n") > 0, F.struct((F.col("x") / F.col("n")).alias("x"), (F.col("y") / F.col("n")).alias("y")))
    mean = F.coalesce(F.when(F.col("weekly"), F.try_element_at("means", _weekday(F.col("day")))), overall)
    value = mean["y"] + F.col("trend") * (F.col("day") - mean["x"])
    return ahead.withColumn("value", value).select(
        *FILE,
        F.col("n").alias("points"),
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("forecast_date"),
        F.col("ahead").alias("horizon_days"),
        F.col("value").alias("forecast_used_mb"),
        F.col("trend").alias("trend_mb_per_day"),
        F.col("size").alias("current_size_mb"),
        F.coalesce(F.col("value") > F.col("size"), F.lit(False)).alias("exceeds_current_size"),
    )
