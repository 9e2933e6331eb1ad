"""DuckDB reference SQL for the weather queries."""

from batchlens.plans.sql_parts import parse_integer_sql, parse_timestamp_sql, words

PARSED_LINES = f"""
SELECT file_name, line, tokens[1] AS year, {parse_integer_sql("tokens[5]")} AS temp,
       {parse_timestamp_sql("array_to_string(tokens[1:4], ' ')", "%Y %m %d %H")} AS observed_at
FROM (SELECT *, {words("line")} AS tokens FROM weather_lines)
"""

WEATHER_READINGS = f"SELECT year, temp FROM ({PARSED_LINES}) WHERE temp IS NOT NULL"

YEARLY_MAX_TEMPERATURE = f"""
SELECT year, max(temp) AS max_temp FROM ({WEATHER_READINGS}) GROUP BY year
"""

WEATHER_READING_TABLE = f"""
SELECT DISTINCT file_name AS station, observed_at, temp FROM ({PARSED_LINES})
WHERE observed_at IS NOT NULL AND temp <> -9999
"""

STATION_DAILY_SERIES = f"""
WITH days AS (
    SELECT station, observed_at::DATE AS day, count(*) AS readings, avg(temp) AS temp
    FROM ({WEATHER_READING_TABLE}) GROUP BY ALL
),
missing AS (
    SELECT station, day + n::INTEGER AS day FROM days, range(1, 8) AS steps(n)
    EXCEPT SELECT station, day FROM days
)
SELECT * FROM days
UNION ALL
SELECT m.station, m.day, 0, (a.temp * (b.day - m.day) + b.temp * (m.day - a.day)) / (b.day - a.day)
FROM missing m
ASOF JOIN days a ON m.station = a.station AND m.day > a.day
ASOF JOIN days b ON m.station = b.station AND m.day < b.day
WHERE b.day - a.day <= 8
"""

STATION_MONTHLY_CLIMATE = f"""
WITH readings AS (
    SELECT *, year(observed_at)::INTEGER AS year, month(observed_at)::INTEGER AS month,
           avg(temp) OVER (PARTITION BY station, month(observed_at)) AS normal
    FROM ({WEATHER_READING_TABLE})
)
SELECT station, year, month, count(*) AS readings, min(temp) AS min_temp, max(temp) AS max_temp,
       avg(temp) AS mean_temp, min(normal) AS normal_temp
FROM readings GROUP BY station, year, month
"""

HOTTEST_STATIONS_BY_YEAR = f"""
WITH peaks AS (
    SELECT year(observed_at)::INTEGER AS year, * FROM ({WEATHER_READING_TABLE})
    QUALIFY row_number() OVER (
        PARTITION BY station, year(observed_at) ORDER BY temp DESC, observed_at) = 1
)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY temp DESC, station) AS rank,
       station, temp AS max_temp, observed_at
FROM peaks QUALIFY rank <= 3
"""
