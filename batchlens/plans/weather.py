"""Queries over weather station files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.analytics import weather
from batchlens.models.seasonal import fit_seasonal_trend
from batchlens.operators.quality import accepted
from batchlens.records import weather as records
from batchlens.sources.tables import load_table


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse year and temperature from lines that have both, keeping the missing-value sentinel."""
    return records.parse_weather_readings(load_table(spark, data_dir, "weather_lines"))


def yearly_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum temperature for each year."""
    return weather.yearly_max(weather_readings(spark, data_dir))


def weather_reading_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-missing temperatures per station and timestamp."""
    return records.build_reading_table(_load_observations(spark, data_dir))


def station_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean temperatures per station, interpolating gaps of up to a week."""
    return weather.daily_series(weather_reading_table(spark, data_dir))


def station_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monthly statistics with its long-term normal per calendar month."""
    return weather.monthly_climate(weather_reading_table(spark, data_dir))


def hottest_stations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's three hottest stations with the timestamps of their peak readings."""
    return weather.hottest_stations(accepted(_load_observations(spark, data_dir)))


def station_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's mean temperature, annual trend and seasonal amplitude."""
    return fit_seasonal_trend(weather_reading_table(spark, data_dir))


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_observations(load_table(spark, data_dir, "weather_lines"))
