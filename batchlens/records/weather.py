"""Parse weather observations from one file per station, with space-padded integers on each line::

year month day hour temperature ...
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.numbers import parse_integer
from batchlens.functions.text import words
from batchlens.functions.times import parse_utc
from batchlens.operators.projection import compute_once
from batchlens.operators.quality import REASON_COLUMN, accepted, first_matching_reason

YEAR_TOKEN_INDEX = 0
TEMPERATURE_TOKEN_INDEX = 4
TIME_PATTERN = "yyyy MM dd HH"

# Sentinel value that stations report for a missing measurement.
MISSING_VALUE = -9999


def parse_temperatures(
    lines: DataFrame,
    key_pos: int = YEAR_TOKEN_INDEX,
    value_pos: int = TEMPERATURE_TOKEN_INDEX,
    missing: int | None = None,
) -> DataFrame:
    """Add ``year`` (an unvalidated string), ``temp`` and a reject ``reason`` for invalid lines."""
    parsed = _with_temperature(lines, value_pos).withColumn(
        "year", F.get("_tokens", key_pos)
    )
    reject_rules = _temperature_reject_rules(max(key_pos, value_pos), missing)
    return parsed.withColumn(REASON_COLUMN, first_matching_reason(*reject_rules)).drop(
        "_tokens"
    )


def parse_weather_readings(
    lines: DataFrame,
    key_pos: int = YEAR_TOKEN_INDEX,
    value_pos: int = TEMPERATURE_TOKEN_INDEX,
    missing: int | None = None,
) -> DataFrame:
    """Return ``(year, temp)`` for valid lines. No sentinel is filtered out unless ``missing`` is set."""
    return accepted(parse_temperatures(lines, key_pos, value_pos, missing)).select(
        "year", "temp"
    )


def parse_observations(
    lines: DataFrame, missing: int | None = MISSING_VALUE
) -> DataFrame:
    """Add ``station``, ``observed_at``, ``temp`` and a reject ``reason`` for invalid lines."""
    time_text = F.array_join(F.slice("_tokens", 1, TEMPERATURE_TOKEN_INDEX), " ")
    with_temp = _with_temperature(lines, TEMPERATURE_TOKEN_INDEX)
    parsed = compute_once(with_temp, "observed_at", parse_utc(time_text, TIME_PATTERN))
    reason = first_matching_reason(
        *_temperature_reject_rules(TEMPERATURE_TOKEN_INDEX, missing),
        (F.isnull("observed_at"), "BAD_TIME"),
    )
    return parsed.withColumns(
        {"station": F.col("file_name"), REASON_COLUMN: reason}
    ).drop("_tokens")


def build_reading_table(observations: DataFrame) -> DataFrame:
    """Return the distinct valid ``(station, observed_at, temp)`` rows from parsed observations."""
    return accepted(observations).select("station", "observed_at", "temp").distinct()


def _with_temperature(lines: DataFrame, token_index: int) -> DataFrame:
    tokenized = compute_once(lines, "_tokens", words("line"))
    return compute_once(tokenized, "temp", parse_integer(F.get("_tokens", token_index)))


def _temperature_reject_rules(
    max_token_index: int, missing: int | None
) -> list[tuple[Column, str]]:
    return [
        (F.size("_tokens") <= max_token_index, "TOO_FEW_FIELDS"),
        (F.isnull("temp"), "BAD_TEMPERATURE"),
        (F.col("temp") == F.lit(missing), "MISSING_VALUE"),
    ]
