"""Brute-force DuckDB reference implementations of the corpus queries that SQL can express."""

from batchlens.llm.words import WORD_PATTERN

_FINITE_VECTORS = """
SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
"""

# Connected components of ``nodes(id)`` and symmetric ``links(a, b)``, labelled by minimum id.
_COMPONENTS = """
reach AS (SELECT id, id AS name FROM nodes UNION SELECT b, name FROM reach JOIN links ON a = id),
components AS (SELECT id, min(name) AS name FROM reach GROUP BY id)
"""

NEAREST_VECTORS = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(v, lambda x: floor(256 * x)) AS v FROM ({_FINITE_VECTORS})
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

TEXT_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT doc_id AS id FROM documents),
bags AS (
    SELECT doc_id, shingle, count(*) AS n, sum(count(*)) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT doc_id, list(word) OVER ahead AS shingle
        FROM (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM (SELECT *, regexp_extract_all(lower(text), '{WORD_PATTERN}') words FROM documents)
        )
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place = 1 OR count(*) OVER ahead = 5
    )
    GROUP BY doc_id, shingle
),
links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b FROM bags x JOIN bags y USING (shingle)
    GROUP BY a, b, x.size, y.size
    HAVING sum(least(x.n, y.n)) / (x.size + y.size - sum(least(x.n, y.n))) >= 0.8
    UNION SELECT x.doc_id, y.doc_id FROM documents x JOIN documents y USING (text)
),
{_COMPONENTS}
SELECT id AS doc_id, name AS class_id, id = name AS kept FROM components
"""

VECTOR_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
vectors AS (SELECT * FROM ({_FINITE_VECTORS}) WHERE len(list_filter(v, lambda x: x <> 0)) > 0),
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b FROM vectors x, vectors y
    WHERE a <> b AND list_cosine_similarity(x.v, y.v) >= 0.9
),
{_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, name AS component_id,
       id = name AS kept
FROM components
"""


def _leave_one_out_count_sql(ngram: str) -> str:
    """Return SQL that counts occurrences of each row's n-gram in all other documents."""
    return f"count(*) OVER (PARTITION BY {ngram}) - count(*) OVER (PARTITION BY {ngram}, doc_id)"


LANGUAGE_MODEL_SCORES = f"""
WITH words AS (
    SELECT *, lag(w) OVER in_order AS v, lag(w, 2) OVER in_order AS u
    FROM (
        SELECT doc_id, unnest(words) AS w, generate_subscripts(words, 1) AS place
        FROM (SELECT *, regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM documents)
    )
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
counts AS (
    SELECT doc_id, place, greatest({_leave_one_out_count_sql("true")}, 1) AS c0, {_leave_one_out_count_sql("w")} AS c1,
           if(place > 1, {_leave_one_out_count_sql("v, w")}, 0) AS c2,
           if(place > 2, {_leave_one_out_count_sql("u, v, w")}, 0) AS c3
    FROM words
),
scores AS (
    SELECT doc_id, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS backoffs,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER in_order
                WHEN c2 > 0 THEN c2 / lag(c1) OVER in_order
                ELSE greatest(c1, 1) / c0 END AS ratio
    FROM counts WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       coalesce(sum(ln(ratio) + backoffs * ln(0.4)), 0) AS log_score,
       exp(-log_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id) GROUP BY doc_id
"""
