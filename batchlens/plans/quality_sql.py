"""DuckDB reference SQL for the input quality queries."""

from batchlens.plans import integers_sql, mail_sql, tower_sql, weather_sql, web_sql
from batchlens.plans.sql_parts import words

_VALIDATED_LINES = f"""
SELECT 'access_log' AS source, file_name, line,
       CASE WHEN remote_addr IS NULL THEN 'TOO_FEW_FIELDS' WHEN status IS NULL THEN 'BAD_STATUS'
            WHEN NOT valid THEN 'ERROR_STATUS' END AS reason
FROM ({web_sql.PARSED_LINES})
UNION ALL
SELECT 'tower_lines', file_name, line,
       CASE WHEN feed NOT IN ('pos', 'net') THEN 'UNKNOWN_FEED' WHEN NOT is_complete THEN 'LINESKIP'
            WHEN ts IS NULL THEN 'TIMESKIP' END
FROM ({tower_sql.PARSED_LINES})
UNION ALL
SELECT 'weather_lines', file_name, line,
       CASE WHEN len({words("line")}) < 5 THEN 'TOO_FEW_FIELDS'
            WHEN temp IS NULL THEN 'BAD_TEMPERATURE' END
FROM ({weather_sql.PARSED_LINES})
UNION ALL
SELECT 'number_lines', file_name, line, CASE WHEN value IS NULL THEN 'NUM_FMT' END
FROM ({integers_sql.PARSED_LINES})
UNION ALL
SELECT 'mail_lines', file_name, line,
       CASE WHEN len(string_split(line, '$$')) < 3 THEN 'TOO_FEW_FIELDS'
            WHEN sender = '' THEN 'NO_SENDER' WHEN subject = '' THEN 'NO_SUBJECT'
            WHEN NOT is_message THEN 'BAD_DATE' END
FROM ({mail_sql.PARSED_LINES})
"""

INPUT_QUALITY_REPORT = f"""
SELECT source, file_name, count(*) AS total, count(*) - count(reason) AS accepted,
       count(reason) AS rejected, count(*) - count(DISTINCT line) AS repeats
FROM ({_VALIDATED_LINES}) GROUP BY source, file_name
"""

REJECT_COUNTS = f"""
SELECT source, reason, count(*) AS n FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL GROUP BY ALL
"""
