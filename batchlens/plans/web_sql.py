"""DuckDB reference SQL defining the expected results of the web log queries."""

from batchlens.plans.sql_parts import parse_integer_sql, parse_timestamp_sql

PARSED_LINES = f"""
SELECT line, file_name, t[1] AS remote_addr, t[2] AS remote_user, substr(t[4], 2) AS time_local,
       t[7] AS request, {parse_integer_sql("t[9]")} AS status,
       {parse_integer_sql("t[10]", "BIGINT")} AS body_bytes_sent,
       t[11] AS http_referer, t[12] || coalesce(' ' || t[13], '') AS http_user_agent,
       coalesce(status < 400, false) AS valid,
       {parse_timestamp_sql("substr(t[4], 2)", "%d/%b/%Y:%H:%M:%S")} AS ts,
       strftime(ts, '%Y%m%d%H') AS hour,
       CASE WHEN length(t[11]) < 8 THEN t[11] WHEN starts_with(bare, '/') THEN bare
            ELSE string_split(bare, '/')[1] END AS referer_domain
FROM (
    SELECT *, if(len(tokens) >= 12, tokens, NULL) AS t,
           replace(replace(replace(t[11], '"', ''), 'http://', ''), 'https://', '') AS bare
    FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS tokens FROM access_log)
)
"""

_TRACKED_PAGE_FILTER = "request IN (SELECT page_path FROM tracked_pages)"

_VIEWS = (
    f"SELECT *, split_part(request, '?', 1) AS page FROM ({PARSED_LINES}) WHERE valid"
)

TIMED_VIEWS = f"SELECT *, ts::DATE AS day FROM ({_VIEWS}) WHERE ts IS NOT NULL"

ACCESS_LOG_TABLE = f"SELECT * EXCLUDE (line) FROM ({PARSED_LINES})"

VALID_REQUESTS = f"{ACCESS_LOG_TABLE} WHERE valid"

TRACKED_PAGES = f"{ACCESS_LOG_TABLE} WHERE {_TRACKED_PAGE_FILTER}"

PAGE_VIEWS = f"SELECT request, count(*) AS pv FROM ({_VIEWS}) WHERE {_TRACKED_PAGE_FILTER} GROUP BY ALL"

PAGE_UNIQUE_IPS = f"""
SELECT request, count(DISTINCT remote_addr) AS ips FROM ({_VIEWS}) WHERE {_TRACKED_PAGE_FILTER} GROUP BY ALL
"""

VIEWS_BY_BROWSER = (
    f"SELECT http_user_agent, count(*) AS pv FROM ({_VIEWS}) GROUP BY ALL"
)

VIEWS_BY_HOUR = f"SELECT hour, count(*) AS pv FROM ({TIMED_VIEWS}) GROUP BY ALL"

VIEWS_BY_REFERER = f"SELECT referer_domain, count(*) AS pv FROM ({_VIEWS}) GROUP BY ALL"

WEB_KPI_DAILY_REPORT = f"""
WITH views AS ({TIMED_VIEWS}), tracked AS (SELECT * FROM views WHERE {_TRACKED_PAGE_FILTER})
SELECT day, 'pv' AS metric, request AS label, count(*) AS n FROM tracked GROUP BY ALL
UNION ALL SELECT day, 'ips', request, count(DISTINCT remote_addr) FROM tracked GROUP BY ALL
UNION ALL SELECT day, 'hour', hour, count(*) FROM views GROUP BY ALL
UNION ALL SELECT day, 'browser', http_user_agent, count(*) FROM views GROUP BY ALL
UNION ALL SELECT day, 'referer', referer_domain, count(*) FROM views GROUP BY ALL
"""

DAILY_PAGE_VIEWS_MERGE = f"""
SELECT day, request, count(DISTINCT line) AS pv, count(DISTINCT remote_addr) AS ips
FROM ({TIMED_VIEWS}) GROUP BY ALL
"""

STREAM_HOURLY_PAGE_KPIS = f"""
SELECT hour, request, count(*) AS pv, count(DISTINCT remote_addr) AS ips
FROM ({TIMED_VIEWS}) WHERE {_TRACKED_PAGE_FILTER} GROUP BY ALL
"""

TOP_PAGES_BY_DAY = f"""
WITH daily AS (
    SELECT day, page, count(*) AS pv, count(DISTINCT remote_addr) AS ips
    FROM ({TIMED_VIEWS}) GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY pv DESC, page) AS rank, page, pv, ips,
       pv / sum(pv) OVER (PARTITION BY day) AS share
FROM daily QUALIFY rank <= 10
"""

HOURLY_ERROR_RATES = f"""
WITH hours AS (
    SELECT hour, date_trunc('hour', ts) AS start, count(*) AS requests,
           count(*) FILTER (status >= 400) AS errors,
           count(*) FILTER (status >= 500) AS server_errors
    FROM ({PARSED_LINES}) WHERE status IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT hour, requests, errors, server_errors, errors / requests AS error_rate,
       sum(errors) OVER earlier / sum(requests) OVER earlier AS prior_error_rate
FROM hours
WINDOW earlier AS (
    ORDER BY start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
"""

_SESSIONIZED_VIEWS = f"""
WITH marked AS (
    SELECT remote_addr, ts, request, page,
           ts - lag(ts) OVER (PARTITION BY remote_addr ORDER BY ts) > INTERVAL 1800 SECONDS AS opens
    FROM ({TIMED_VIEWS})
)
SELECT *, count(*) FILTER (opens) OVER (PARTITION BY remote_addr ORDER BY ts) AS visit FROM marked
"""

WEB_SESSIONS = f"""
SELECT remote_addr, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS pv,
       first(request ORDER BY ts, request) AS entry_path,
       last(request ORDER BY ts, request) AS exit_path
FROM ({_SESSIONIZED_VIEWS}) GROUP BY remote_addr, visit
"""

STREAM_WEB_SESSIONS = (
    f"SELECT remote_addr, started_at, ended_at, pv FROM ({WEB_SESSIONS})"
)

DAILY_SESSION_SUMMARY = f"""
SELECT started_at::DATE AS day, count(*) AS sessions, avg((pv = 1)::INTEGER) AS bounce_rate,
       avg(pv) AS mean_pv, avg(date_diff('second', started_at, ended_at)) AS mean_seconds
FROM ({WEB_SESSIONS}) GROUP BY day
"""

VISITOR_RETENTION = f"""
WITH days AS (SELECT DISTINCT remote_addr, day FROM ({TIMED_VIEWS})),
firsts AS (SELECT remote_addr, min(day) AS first_day FROM days GROUP BY ALL),
cohorts AS (SELECT first_day, count(*) AS size FROM firsts GROUP BY ALL)
SELECT first_day, (day - first_day)::INTEGER AS days_later, count(*) AS visitors,
       count(*) / min(size) AS share
FROM days JOIN firsts USING (remote_addr) JOIN cohorts USING (first_day) GROUP BY ALL
"""

RELATED_PAGES = f"""
WITH seen AS (SELECT DISTINCT remote_addr, page FROM ({_VIEWS})),
pairs AS (
    SELECT a.page, b.page AS other_page, count(*) AS visitors
    FROM seen a JOIN seen b ON a.remote_addr = b.remote_addr AND a.page <> b.page GROUP BY ALL
)
SELECT page, row_number() OVER (PARTITION BY page ORDER BY visitors DESC, other_page) AS rank,
       other_page, visitors
FROM pairs QUALIFY rank <= 5
"""

REFERRER_ATTRIBUTION = f"""
WITH views AS ({TIMED_VIEWS}),
referrals AS (
    SELECT remote_addr, ts, referer_domain AS source FROM views
    WHERE regexp_matches(http_referer, '^"https?://') AND referer_domain <> 'blog.example'
),
tracked AS (SELECT remote_addr, ts, request, count(*) pv FROM views WHERE {_TRACKED_PAGE_FILTER} GROUP BY ALL),
credited AS (
    SELECT request, pv, first(source ORDER BY r.ts, source) AS first_source,
           first(source ORDER BY r.ts DESC, source) AS last_source
    FROM tracked v LEFT JOIN referrals r ON r.remote_addr = v.remote_addr AND r.ts <= v.ts
    GROUP BY v.remote_addr, v.ts, request, pv
)
SELECT request, coalesce(source, '(none)') AS source, sum(as_first)::BIGINT AS first_pv,
       sum(as_last)::BIGINT AS last_pv
FROM (
    SELECT request, first_source AS source, pv AS as_first, 0 AS as_last FROM credited
    UNION ALL SELECT request, last_source, 0, pv FROM credited
)
GROUP BY ALL
"""

FREQUENT_CLICK_PATHS = f"""
WITH RECURSIVE runs AS (
    SELECT * FROM ({_SESSIONIZED_VIEWS})
    QUALIFY page IS DISTINCT FROM lag(page) OVER (PARTITION BY remote_addr, visit ORDER BY ts, page)
),
steps AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY remote_addr, visit) AS session, page,
           row_number() OVER (PARTITION BY remote_addr, visit ORDER BY ts, page) AS step
    FROM runs
),
needed AS (SELECT greatest(3, max(session) / 5000) AS least FROM steps),
routes AS (
    SELECT session, step, page AS route, 1 AS pages, NULL::BIGINT AS started,
           count(DISTINCT session) OVER (PARTITION BY page) AS sessions
    FROM steps
    UNION ALL
    SELECT s.session, s.step, route || ' ' || page, pages + 1, sessions,
           count(DISTINCT s.session) OVER (PARTITION BY route, page)
    FROM routes r JOIN steps s ON s.session = r.session AND s.step = r.step + 1
    WHERE sessions >= (FROM needed)
)
SELECT DISTINCT route, pages, sessions, sessions / started AS follow_rate
FROM routes WHERE pages > 1 AND sessions >= (FROM needed)
"""
