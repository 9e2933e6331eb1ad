"""DuckDB reference SQL for the mail queries."""

from batchlens.plans.sql_parts import parse_timestamp_sql, trim_sql

PARSED_LINES = f"""
SELECT file_name, line, sender, subject,
       if(regexp_full_match(stamp, '[0-9]{{1,13}}'), epoch_ms(try_cast(stamp AS BIGINT)),
          {parse_timestamp_sql("'2015 ' || stamp", "%Y %d %m %H:%M")}) AS sent_at,
       coalesce(sender <> '' AND subject <> '' AND sent_at IS NOT NULL, false) AS is_message
FROM (
    SELECT *, {trim_sql("fields[1]")} AS sender, {trim_sql("fields[2]")} AS subject,
           {trim_sql("fields[3]")} AS stamp
    FROM (SELECT *, string_split(line, '$$') AS fields FROM mail_lines)
)
"""

_MESSAGES = f"SELECT sender, subject, sent_at FROM ({PARSED_LINES}) WHERE is_message"

MAIL_REPLIES = f"SELECT * FROM ({_MESSAGES}) WHERE contains(subject, 'Re:')"

MAIL_TOPICS = f"""SELECT *, {trim_sql("replace(subject, 'Re:', '')")} AS topic FROM ({_MESSAGES})"""

_MESSAGES_WITH_OWNER = f"""
SELECT *, first_value(sender) OVER (PARTITION BY topic ORDER BY sent_at, sender) AS owner
FROM ({MAIL_TOPICS})
"""

THREAD_OWNERS = f"SELECT DISTINCT topic, owner FROM ({_MESSAGES_WITH_OWNER})"

THREAD_REPLIES = f"""
SELECT topic, owner, count(*) FILTER (sender <> owner) AS replies FROM ({_MESSAGES_WITH_OWNER}) GROUP BY ALL
"""

STREAM_THREAD_REPLIES = THREAD_REPLIES

REPLIES_RECEIVED = f"""
SELECT owner, count(*) FILTER (sender <> owner) AS replies FROM ({_MESSAGES_WITH_OWNER}) GROUP BY owner
"""

REPLIES_SENT = f"""
SELECT sender, count(*) AS replies FROM ({PARSED_LINES})
WHERE sender <> '' AND contains(subject, 'Re:') GROUP BY sender
"""

MAIL_REPLY_GRAPH = f"""
WITH edges AS (
    SELECT sender, owner, count(*) AS replies, count(DISTINCT topic) AS topics
    FROM ({_MESSAGES_WITH_OWNER}) WHERE sender <> owner GROUP BY ALL
)
SELECT e.*, coalesce(back.replies, 0) AS replies_back
FROM edges e LEFT JOIN edges back ON back.sender = e.owner AND back.owner = e.sender
"""

THREAD_RESPONSE_TIMES = f"""
SELECT topic, owner, min(sent_at) AS opened_at, max(sent_at) AS last_at,
       count(DISTINCT sender) AS participants,
       (min(epoch_ms(sent_at)) FILTER (sender <> owner) - min(epoch_ms(sent_at))) // 1000
           AS wait_seconds
FROM ({_MESSAGES_WITH_OWNER}) GROUP BY topic, owner
"""
