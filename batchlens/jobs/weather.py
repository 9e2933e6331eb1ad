"""Jobs that process weather station files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from batchlens.analytics.weather import MAX_GAP_DAYS, daily_series, yearly_max
from batchlens.jobs.registry import RejectCounts, job, require_new_output
from batchlens.operators.quality import accepted, audit
from batchlens.records import weather
from batchlens.sources.sinks import (
    FAIL_IF_EXISTS,
    REPLACE,
    write_delimited,
    write_table,
)
from batchlens.sources.text import Paths, scan_lines


@job
def yearly_max_temperature(
    spark: SparkSession,
    input_path: str,
    output: str,
    *,
    missing: int | None = None,
    strict: bool = False,
) -> RejectCounts:
    """Find each year's highest temperature.

    Writes tab-separated (year, maximum) pairs. Fails if the output directory exists.
    """
    require_new_output(spark, output)
    parsed = weather.parse_temperatures(scan_lines(spark, input_path), missing=missing)
    reject_counts = audit(parsed, strict)
    write_delimited(yearly_max(accepted(parsed)), output, mode=FAIL_IF_EXISTS)
    return reject_counts


@job
def weather_reading_table(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    *,
    missing: int = weather.MISSING_VALUE,
    strict: bool = False,
) -> RejectCounts:
    """Write the distinct temperatures per station and time as a Parquet table."""
    parsed = weather.parse_observations(scan_lines(spark, inputs), missing)
    reject_counts = audit(parsed, strict)
    write_table(weather.build_reading_table(parsed), output, mode=REPLACE)
    return reject_counts


@job
def station_daily_series(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    *,
    max_gap_days: int = MAX_GAP_DAYS,
    missing: int = weather.MISSING_VALUE,
    strict: bool = False,
) -> RejectCounts:
    """Write each station's daily mean temperature as a Parquet table, filling short gaps."""
    parsed = weather.parse_observations(scan_lines(spark, inputs), missing)
    reject_counts = audit(parsed, strict)
    write_table(
        daily_series(weather.build_reading_table(parsed), max_gap_days),
        output,
        mode=REPLACE,
    )
    return reject_counts
