"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations


def words(expr: str) -> str:
    return rf"regexp_extract_all({expr}, '[^ \t\n\r\f]+')"


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_integer_sql(expr: str, data_type: str = "INTEGER") -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS {data_type}), NULL)"


def parse_timestamp_sql(expr: str, pattern: str) -> str:
    """Build SQL that parses a timestamp, or yields NULL if it does not round-trip exactly."""
    parsed = f"try_strptime({expr}, '{pattern}')"
    return f"if(strftime({parsed}, '{pattern}') = {expr} AND year({parsed}) > 0, {parsed}, NULL)"
