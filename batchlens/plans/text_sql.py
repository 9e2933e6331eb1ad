"""DuckDB reference SQL for the text queries."""

from batchlens.plans.sql_parts import words

TOKENIZE = f"SELECT unnest({words('line')}) AS word FROM text_lines"

WORD_COUNT = f"SELECT word, count(*) AS n FROM ({TOKENIZE}) GROUP BY word"

STREAM_WORD_COUNT = WORD_COUNT

WORD_FREQUENCY_RANKS = f"""
SELECT word, n, row_number() OVER by_count AS rank,
       sum(n) OVER by_count / sum(n) OVER () AS coverage
FROM ({WORD_COUNT})
WINDOW by_count AS (ORDER BY n DESC, word)
"""

WORD_DOCUMENT_INDEX = f"""
WITH tokens AS (SELECT doc_id, unnest({words("text")}) AS word FROM documents),
counts AS (SELECT word, doc_id, count(*) AS times FROM tokens GROUP BY ALL)
SELECT word, count(*) AS docs, sum(times)::BIGINT AS n,
       string_agg(doc_id || ':' || times, ',' ORDER BY doc_id) AS postings
FROM counts GROUP BY word
"""

DOCUMENT_KEYWORDS = f"""
WITH tokens AS (SELECT doc_id, unnest({words("text")}) AS word FROM documents),
counts AS (SELECT doc_id, word, count(*) AS n FROM tokens GROUP BY ALL),
scores AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS docs, (1 + ln(n)) * ln(total / docs) AS score
    FROM counts, (SELECT count(DISTINCT doc_id) AS total FROM counts)
)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS rank,
       word, n, docs, score
FROM scores QUALIFY rank <= 10
"""

DISTINCT_LINES = "SELECT DISTINCT line FROM text_lines"

STREAM_DISTINCT_LINES = DISTINCT_LINES

UNION_DISTINCT = """
SELECT line FROM text_lines UNION SELECT unnest(string_split(text, chr(10))) FROM documents
"""
