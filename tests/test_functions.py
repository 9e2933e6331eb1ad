"""Tests for column expressions and record parsers, using plain Python as the reference."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchlens.analytics.dwell import slot_labels, assign_time_slots
from batchlens.functions.numbers import parse_integer
from batchlens.functions.text import trim_blanks, words
from batchlens.functions.times import hour_label, hour_of_day, parse_utc, utc_day
from batchlens.records.access_log import access_log_table
from batchlens.records.weather import parse_weather_readings
from tests.helpers import frame, make_lines_df, rows, collect_ordered_rows
from tests.odd_tables import log_line

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)

# Spark datetime patterns mapped to the equivalent Python strptime formats.
PATTERNS = {
    "yyyy-MM-dd HH:mm:ss": "%Y-%m-%d %H:%M:%S",
    "dd/MMM/yyyy:HH:mm:ss": "%d/%b/%Y:%H:%M:%S",
    "yyyy dd MMM, HH:mm": "%Y %d %b, %H:%M",
    "yyyy MM dd HH": "%Y %m %d %H",
}
TIMES = st.datetimes(datetime(1000, 1, 1), datetime(9999, 12, 31))


def parse_time_strict(text: str, python_pattern: str) -> datetime | None:
    try:
        parsed = datetime.strptime(text, python_pattern)
    except ValueError:
        return None
    formatted = parsed.strftime(python_pattern.replace("%Y", f"{parsed.year:04d}"))
    return parsed if formatted == text else None


@pytest.mark.parametrize("pattern", PATTERNS)
def test_timestamps_with_single_character_edits_are_parsed_strictly(spark, pattern):
    edge_cases = [
        datetime(2016, 2, 29, 23, 59, 59),
        datetime(2015, 3, 8, 2, 30),
        datetime(1900, 12, 31),
    ]
    texts = [
        text[:i] + replacement + text[i + 1 :]
        for text in (time.strftime(PATTERNS[pattern]) for time in edge_cases)
        for i in range(len(text) + 1)
        for replacement in [*"0123469 +ZTa", ""]
    ]
    parsed = make_lines_df(spark, *texts).select(parse_utc(F.col("line"), pattern))
    assert collect_ordered_rows(parsed) == [
        (parse_time_strict(text, PATTERNS[pattern]),) for text in texts
    ]


@few_examples
@given(times=st.lists(TIMES, min_size=50))
def test_calendar_fields_use_utc(spark, times):
    actual = frame(spark, "ts timestamp", [(time,) for time in times]).select(
        utc_day("ts"), hour_of_day("ts"), hour_label("ts")
    )
    assert collect_ordered_rows(actual) == [
        (t.date(), t.hour, t.strftime("%Y%m%d%H")) for t in times
    ]


@few_examples
@given(
    texts=st.lists(
        st.text("+-0129 .٧", max_size=12) | st.integers().map(str), min_size=80
    )
)
def test_parse_integer_accepts_optional_sign_and_ascii_digits_in_int32_range(
    spark, texts
):
    def parse_reference(text: str) -> int | None:
        is_valid = re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        return int(text) if is_valid else None

    parsed = make_lines_df(spark, *texts).select(parse_integer(F.col("line")))
    assert collect_ordered_rows(parsed) == [(parse_reference(text),) for text in texts]


def test_tokenizing_and_trimming_use_different_whitespace_sets(spark):
    lines = make_lines_df(spark, "\x00\x0b a\x0bb\tc\xa0d\x0ce \x1f")
    assert rows(lines.select(words("line"))) == [
        (["\x00\x0b", "a\x0bb", "c\xa0d", "e", "\x1f"],)
    ]
    assert rows(lines.select(trim_blanks("line").alias("line"))) == [
        ("a\x0bb\tc\xa0d\x0ce",)
    ]


def test_parses_access_log_fields(spark):
    table = access_log_table(
        make_lines_df(spark, log_line(time="18/Sep/2013:06:49:57"))
    )
    assert dict(zip(table.columns, *rows(table))) == {
        "file_name": "input.txt",
        "remote_addr": "192.0.2.1",
        "remote_user": "-",
        "time_local": "18/Sep/2013:06:49:57",
        "request": "/about",
        "status": 200,
        "body_bytes_sent": 512,
        "http_referer": '"http://example.com:8080/a"',
        "http_user_agent": '"Browser/5.0 (X11;',
        "valid": True,
        "ts": datetime(2013, 9, 18, 6, 49, 57),
        "hour": "2013091806",
        "referer_domain": "example.com:8080",
    }


def test_weather_field_positions_are_configurable(spark):
    lines = make_lines_df(spark, " 2014  07 -5", "2014 08")
    assert rows(parse_weather_readings(lines, key_pos=1, value_pos=2)) == [("07", -5)]


def test_slot_with_boundary_at_hour_24_ends_on_next_day(spark):
    pings = frame(
        spark, "ts timestamp", [(datetime(2015, 1, 1, hour),) for hour in (5, 6, 23)]
    )
    assert rows(assign_time_slots(pings, (6, 24)).drop("ts").distinct()) == [
        (date(2015, 1, 1), "00-6", datetime(2015, 1, 1, 6)),
        (date(2015, 1, 1), "6-24", datetime(2015, 1, 2)),
    ]


@pytest.mark.parametrize("cuts", [(), (0, 9), (9, 9), (17, 9), (9, 25)])
def test_slot_boundaries_must_be_strictly_increasing_valid_hours(cuts):
    with pytest.raises(ValueError, match="rising hours"):
        slot_labels(cuts)
