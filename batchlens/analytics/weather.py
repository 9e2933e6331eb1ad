"""Temperature records, daily series and monthly climate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.times import utc_day
from batchlens.operators.ranking import top_k

# Maximum number of consecutive missing days to interpolate in a daily series.
MAX_GAP_DAYS = 7


def yearly_max(temperatures: DataFrame) -> DataFrame:
    """Return ``(year, max_temp)`` from ``(year, temp)`` rows."""
    return temperatures.groupBy("year").agg(F.max("temp").alias("max_temp"))


def daily_series(readings: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Return daily means as ``(station, day, readings, temp)``, with short gaps filled in.

    A filled day has zero readings and is linearly interpolated between the surrounding means.
    """
    daily_means = readings.groupBy("station", utc_day("observed_at").alias("day")).agg(
        F.count("*").alias("readings"), F.avg("temp").alias("temp")
    )
    window = Window.partitionBy("station").orderBy("day")
    with_deltas = daily_means.withColumns(
        {
            "span": F.datediff(F.lead("day").over(window), "day"),
            "rise": F.lead("temp").over(window) - F.col("temp"),
        }
    )
    step_expr = (
        f"explode(sequence(0, if(span - 1 <= {max_gap_days}, span - 1, 0))) AS step"
    )
    return with_deltas.selectExpr("*", step_expr).selectExpr(
        "station",
        "date_add(day, step) AS day",
        "if(step = 0, readings, 0) AS readings",
        "if(step = 0, temp, temp + rise * step / span) AS temp",
    )


def monthly_climate(readings: DataFrame) -> DataFrame:
    """Return monthly statistics per station, with its mean for that month across all years."""
    day = utc_day("observed_at")
    with_year_month = readings.withColumns({"year": F.year(day), "month": F.month(day)})
    monthly_stats = with_year_month.groupBy("station", "year", "month").agg(
        F.count("*").alias("readings"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.sum("temp").alias("total"),
    )
    month_window = Window.partitionBy("station", "month")
    return monthly_stats.withColumns(
        {
            "mean_temp": F.col("total") / F.col("readings"),
            "normal_temp": F.sum("total").over(month_window)
            / F.sum("readings").over(month_window),
        }
    ).drop("total")


def hottest_stations(readings: DataFrame, k: int = 3) -> DataFrame:
    """Return each year's ``k`` hottest stations, with the time each first reached its maximum."""
    year = F.year(utc_day("observed_at")).alias("year")
    peak = F.max(F.struct("temp", -F.unix_seconds("observed_at"), "observed_at"))
    peaks = (
        readings.groupBy(year, "station")
        .agg(peak.alias("peak"))
        .selectExpr("year", "station", "peak.temp AS max_temp", "peak.observed_at")
    )
    ranked = top_k(peaks, ["year"], [F.desc("max_temp"), "station"], k)
    return ranked.select("year", "rank", "station", "max_temp", "observed_at")
