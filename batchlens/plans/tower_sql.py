"""DuckDB reference SQL for the cell-tower queries."""

from batchlens.plans.sql_parts import parse_timestamp_sql

PARSED_LINES = f"""
SELECT *, {parse_timestamp_sql("stamp", "%Y-%m-%d %H:%M:%S")} AS ts,
       coalesce(imsi <> '' AND position <> '' AND stamp IS NOT NULL, false) AS is_complete
FROM (
    SELECT file_name, arrived_at, line, feed, fields[1] AS imsi,
           CASE feed WHEN 'pos' THEN fields[4] WHEN 'net' THEN fields[3] END AS position,
           CASE feed WHEN 'pos' THEN fields[5] WHEN 'net' THEN fields[4] END AS stamp
    FROM (
        SELECT *, left(file_name, 3) AS feed, string_split(rtrim(line, chr(9)), chr(9)) AS fields
        FROM tower_lines
    )
)
"""

UNION_FEEDS = f"""
SELECT feed, imsi, position, stamp AS time_text FROM ({PARSED_LINES}) WHERE feed IN ('pos', 'net')
"""

TOWER_PING_TABLE = f"""
SELECT feed, imsi, position, ts, ts::DATE AS day FROM ({PARSED_LINES})
WHERE is_complete AND ts IS NOT NULL
"""

TOWER_REJECT_COUNTS = f"""
SELECT feed,
       CASE WHEN NOT is_complete THEN 'LINESKIP'
            WHEN NOT starts_with(stamp, '2015-01-01') THEN 'OUTOFTIMESKIP'
            WHEN ts IS NULL THEN 'TIMESKIP'
            WHEN hour(ts) >= 17 THEN 'OUTOFTIMESKIP'
            ELSE 'ACCEPTED' END AS reason,
       count(*) AS n
FROM ({PARSED_LINES}) WHERE feed IN ('pos', 'net') GROUP BY ALL
"""

ON_DAY = f"SELECT * FROM ({TOWER_PING_TABLE}) WHERE day = DATE '2015-01-01'"

COLLAPSE_PINGS = f"""
SELECT imsi, max(position) AS position, ts FROM ({TOWER_PING_TABLE}) GROUP BY imsi, ts
"""

_SLOT = """
CASE WHEN hour(ts) < 9 THEN '00-9' WHEN hour(ts) < 17 THEN '9-17' ELSE '17-24' END AS slot,
ts::DATE + to_hours(split_part(slot, '-', 2)::INTEGER) AS slot_end
"""

TIME_SLOTS = f"SELECT *, {_SLOT} FROM ({TOWER_PING_TABLE}) WHERE hour(ts) < 17"

_ALL_GAPS = f"""
SELECT *, date_diff('second', ts,
    coalesce(lead(ts) OVER (PARTITION BY imsi, slot_end ORDER BY ts), slot_end)) AS gap_s
FROM (SELECT *, ts::DATE AS day, {_SLOT} FROM ({COLLAPSE_PINGS}))
"""

PING_GAPS = f"SELECT * FROM ({_ALL_GAPS}) WHERE slot <> '17-24'"

DWELL_DAILY_REFRESH = f"""
SELECT imsi, day, slot, position, sum(gap_s) / 60 AS minutes
FROM ({_ALL_GAPS}) WHERE gap_s <= 3600 GROUP BY ALL
"""

STREAM_DWELL_TIME = DWELL_DAILY_REFRESH

DWELL_TIME = f"SELECT * FROM ({DWELL_DAILY_REFRESH}) WHERE slot <> '17-24'"

TOP_DWELL = f"""
SELECT *, row_number() OVER (PARTITION BY imsi, day, slot ORDER BY minutes DESC, position) AS rank
FROM ({DWELL_TIME}) QUALIFY rank <= 3
"""

DWELL_TOP_POSITIONS = f"""
SELECT imsi, slot, rank, position, minutes FROM ({TOP_DWELL}) WHERE day = DATE '2015-01-01'
"""

HOME_WORK_POSITIONS = f"""
WITH totals AS (
    SELECT imsi, slot = '9-17' AS at_work, position, sum(gap_s) AS seconds
    FROM ({_ALL_GAPS}) WHERE gap_s <= 3600 GROUP BY ALL
)
SELECT imsi,
       first(position ORDER BY seconds DESC, position) FILTER (NOT at_work) AS home_position,
       first(position ORDER BY seconds DESC, position) FILTER (at_work) AS work_position
FROM totals GROUP BY imsi
"""

COMMUTER_FLOWS = f"""
SELECT home_position, work_position, count(*) AS commuters FROM ({HOME_WORK_POSITIONS})
WHERE home_position <> work_position GROUP BY ALL
"""

_PINGS_WITH_PREVIOUS = f"""
SELECT *, lag(position) OVER timeline AS before,
       date_diff('second', lag(ts) OVER timeline, ts) AS seconds
FROM ({COLLAPSE_PINGS}) WINDOW timeline AS (PARTITION BY imsi ORDER BY ts)
"""

SUBSCRIBER_STAYS = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (before <> position OR seconds > 3600)
              OVER (PARTITION BY imsi ORDER BY ts) AS stay
    FROM ({_PINGS_WITH_PREVIOUS})
)
SELECT imsi, min(ts) AS started_at, max(ts) AS ended_at, position, count(*) AS pings
FROM numbered GROUP BY imsi, stay, position
"""

SUBSCRIBER_ENCOUNTERS = f"""
WITH stays AS MATERIALIZED ({SUBSCRIBER_STAYS}),
met AS (
    SELECT a.imsi, b.imsi AS other_imsi, position, greatest(a.started_at, b.started_at) AS since,
           date_diff('second', since, least(a.ended_at, b.ended_at)) AS overlap
    FROM stays a JOIN stays b USING (position) WHERE a.imsi < b.imsi AND overlap >= 3600
)
SELECT imsi, other_imsi, count(*) AS encounters, count(DISTINCT position) AS positions,
       sum(overlap)::BIGINT AS seconds, min(since) AS first_met_at
FROM met GROUP BY ALL
"""

MOVES = f"""
SELECT imsi, ts AS moved_at, before AS from_position, position AS to_position, seconds
FROM ({_PINGS_WITH_PREVIOUS}) WHERE before <> position AND seconds <= 3600
"""

POSITION_MOVES = f"""
SELECT from_position, to_position, count(*) AS moves, count(DISTINCT imsi) AS subscribers,
       avg(seconds) AS mean_seconds
FROM ({MOVES}) GROUP BY ALL
"""

POSITION_HOURLY_LOAD = f"""
WITH hours AS (
    SELECT position, date_trunc('hour', ts) AS hour_start, count(DISTINCT (imsi, ts)) AS pings,
           count(DISTINCT imsi) AS subscribers
    FROM ({TOWER_PING_TABLE}) GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY position, hour_start::DATE ORDER BY subscribers DESC, hour_start) = 1 AS busiest
FROM hours
"""

STREAM_PING_INGEST = f"""
WITH stored AS (
    SELECT feed, imsi, position, ts, min(arrived_at) AS first_arrival
    FROM ({PARSED_LINES}) WHERE is_complete AND ts IS NOT NULL GROUP BY ALL
)
SELECT feed, ts::DATE AS day, count(*) AS pings,
       count(*) FILTER (first_arrival > ts + INTERVAL 12 HOURS) AS late_pings
FROM stored GROUP BY ALL
"""

STREAM_LAST_POSITION = f"""
SELECT imsi, arg_max(position, ts) AS position, min(ts) AS first_seen_at, max(ts) AS last_seen_at
FROM ({COLLAPSE_PINGS}) GROUP BY imsi
"""
