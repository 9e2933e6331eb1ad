"""Pushdown filters that skip pages when looking up a few keys in a sorted Parquet table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows per Parquet page in a sorted file. A page is the smallest unit that can be read.
PAGE_ROWS = 1_000

# Limits on the number of keys pushed down to a scan and the characters used per string key.
MAX_PUSHDOWN_KEYS = 128
MAX_KEY_LENGTH = 64


def build_key_filter(df: DataFrame, key_col: str) -> Column:
    """Build a predicate matching at least the ``key_col`` values in ``df``, which must be non-null.

    With few keys, Parquet checks it against each page's min/max statistics. With too many, it is
    always true. Either way it can match extra rows, so join with ``df`` afterwards.
    """
    is_string = dict(df.dtypes)[key_col] == "string"
    key = F.substring(key_col, 1, MAX_KEY_LENGTH) if is_string else F.col(key_col)
    values = [
        value
        for (value,) in df.select(key).distinct().limit(MAX_PUSHDOWN_KEYS + 1).collect()
    ]
    # Invalid UTF-8 is collected as replacement characters, which would not match the stored bytes.
    if (
        not 0 < len(values) <= MAX_PUSHDOWN_KEYS
        or is_string
        and "\ufffd" in "".join(values)
    ):
        return F.lit(True)
    return _balanced_or([_matches_key(F.col(key_col), value) for value in values])


def _matches_key(column: Column, value: object) -> Column:
    if not isinstance(value, str) or len(value) < MAX_KEY_LENGTH:
        return column == value
    return column.startswith(value)


def _balanced_or(conditions: list[Column]) -> Column:
    """Build a balanced OR tree. Parquet would use only the min and max of a long ``IN`` list."""
    mid = len(conditions) // 2
    return (
        _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
        if mid
        else conditions[0]
    )
