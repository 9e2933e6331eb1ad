"""DuckDB reference SQL for the integer queries."""

from batchlens.plans.sql_parts import parse_integer_sql

PARSED_LINES = (
    f"SELECT file_name, line, {parse_integer_sql('line')} AS value FROM number_lines"
)

VALID_INTS = f"SELECT value FROM ({PARSED_LINES}) WHERE value IS NOT NULL"

SORTED_DISTINCT_INTEGERS = f"SELECT DISTINCT value FROM ({VALID_INTS}) ORDER BY value"

NUMBER_ASCENDING = (
    f"SELECT row_number() OVER (ORDER BY value) AS rownum, value FROM ({VALID_INTS})"
)

NUMBER_DESCENDING = f"""
SELECT row_number() OVER (ORDER BY value DESC) AS rownum, value FROM ({VALID_INTS})
"""

INTEGER_PERCENTILES = f"""
WITH numbered AS (
    SELECT value, row_number() OVER (ORDER BY value) AS place,
           count(*) OVER (ORDER BY value) AS at_or_below
    FROM ({VALID_INTS})
),
wanted AS (
    SELECT p::INTEGER AS percentile, (p * (SELECT count(*) FROM numbered) + 99) // 100 AS place
    FROM range(1, 101) AS percentiles(p)
)
SELECT percentile, value, at_or_below FROM wanted JOIN numbered USING (place)
"""
