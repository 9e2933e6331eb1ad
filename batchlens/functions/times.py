"""Strict timestamp parsing and UTC calendar fields, independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

ISO_PATTERN = "yyyy-MM-dd HH:mm:ss"

MONTH_NAMES = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# Regex for each datetime pattern field. Numbers must be zero-padded and month names in English.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": f"(?:{MONTH_NAMES})",
    "MM": "[01][0-9]",
    "dd": "[0-3][0-9]",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def parse_utc(text: Column, pattern: str = ISO_PATTERN) -> Column:
    """Parse a UTC timestamp, returning null unless it is valid and matches ``pattern`` exactly."""
    regex = re.sub(
        "[A-Za-z]+", lambda match: _FIELD_PATTERNS[match.group()], re.escape(pattern)
    )
    iso_text = text if pattern == ISO_PATTERN else _to_iso_format(text, pattern)
    return F.when(
        text.rlike(rf"\A{regex}\z"),
        F.concat(iso_text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_utc_in_year(text: Column, pattern: str, year: int) -> Column:
    """Parse text that omits the year with :func:`parse_utc`, using the given ``year``."""
    return parse_utc(F.concat(F.lit(f"{year:04d} "), text), f"yyyy {pattern}")


def period_number(ts: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the epoch."""
    return F.floor(F.unix_seconds(ts) / period_seconds)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_number(ts, HOUR), 24).cast("int")


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_number(ts, HOUR) * HOUR)


def hour_label(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMddHH`` in UTC."""
    date_text = F.replace(utc_day(ts).cast("string"), F.lit("-"))
    return F.concat(date_text, F.lpad(hour_of_day(ts).cast("string"), 2, "0"))


def _to_iso_format(text: Column, pattern: str) -> Column:
    """Reorder fixed-width fields into ISO format for a cast, which is faster than pattern parsing."""

    def extract(field: str) -> Column:
        start = pattern.find(field)
        return F.substring(text, start + 1, len(field)) if start >= 0 else F.lit("00")

    if "MMM" in pattern:
        month = F.find_in_set(extract("MMM"), F.lit(MONTH_NAMES.replace("|", ",")))
    else:
        month = extract("MM")
    date_text = F.concat_ws("-", extract("yyyy"), month, extract("dd"))
    return F.concat_ws(
        " ", date_text, F.concat_ws(":", extract("HH"), extract("mm"), extract("ss"))
    )
