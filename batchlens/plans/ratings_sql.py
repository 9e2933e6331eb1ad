"""DuckDB reference SQL for the rating queries."""

VALID_RATINGS = """
SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
"""

BEST_RATINGS = f"""
SELECT user_id, item_id, max(rating) AS rating, max(rated_epoch) AS rated_epoch
FROM ({VALID_RATINGS}) GROUP BY ALL
"""

# CTEs for the recommender stages. They require an input relation named "rated".
_STAGES_CTE = """
pairs AS (
    SELECT a.item_id, b.item_id AS other_id, count(*) AS n
    FROM rated a JOIN rated b USING (user_id) GROUP BY ALL
),
partials AS (
    SELECT user_id, r.item_id AS rated_id, other_id AS item_id, n * rating AS partial
    FROM rated r JOIN pairs p ON p.item_id = r.item_id
),
totals AS (SELECT user_id, item_id, sum(partial) AS score FROM partials GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank
    FROM totals ANTI JOIN rated USING (user_id, item_id)
)"""

_WITH_STAGES = f"WITH rated AS ({BEST_RATINGS}), {_STAGES_CTE}"

USER_VECTORS = f"""
SELECT user_id, list(struct_pack(item_id, rating) ORDER BY item_id, rating) AS rated_items
FROM ({VALID_RATINGS}) GROUP BY user_id
"""

ITEM_RATINGS = f"SELECT item_id, user_id, rating FROM ({VALID_RATINGS})"

ITEM_COOCCURRENCE = f"{_WITH_STAGES} SELECT * FROM pairs"

COOCCURRENCE_INCREMENTAL_UPDATE = ITEM_COOCCURRENCE

PARTIAL_SCORES = f"{_WITH_STAGES} SELECT * FROM partials"

TOTAL_SCORES = f"{_WITH_STAGES} SELECT * FROM totals"

EXCLUDE_SEEN = f"{_WITH_STAGES} SELECT user_id, item_id, score FROM ranked"

RANK_UNSEEN_ITEMS = f"{_WITH_STAGES} SELECT * FROM ranked"

RECOMMEND_TOP_ITEMS = f"""
{_WITH_STAGES} SELECT user_id, rank, item_id, score FROM ranked WHERE rank <= 10
"""

RECOMMENDATION_REASONS = f"""
{_WITH_STAGES}
SELECT user_id, rank, item_id, score, rated_id AS because_id, partial
FROM ranked JOIN partials USING (user_id, item_id) WHERE rank <= 3
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY partial DESC, rated_id) = 1
"""

RECOMMEND_HOLDOUT_HIT_RATE = f"""
WITH every_pair AS ({BEST_RATINGS}),
hidden AS (
    SELECT user_id, item_id FROM every_pair
    QUALIFY count(*) OVER (PARTITION BY user_id) > 1 AND row_number() OVER (
        PARTITION BY user_id ORDER BY rated_epoch DESC NULLS LAST, item_id DESC) = 1
),
rated AS (SELECT * FROM every_pair ANTI JOIN hidden USING (user_id, item_id)),
{_STAGES_CTE},
audiences AS (SELECT item_id, count(*) AS raters FROM rated GROUP BY ALL),
offers AS (SELECT user_id, unnest((SELECT list(item_id) FROM audiences)) AS item_id FROM hidden),
popular AS (
    SELECT user_id, item_id,
           row_number() OVER (PARTITION BY user_id ORDER BY raters DESC, item_id) AS rank
    FROM offers JOIN audiences USING (item_id) ANTI JOIN rated USING (user_id, item_id)
),
outcomes AS (
    SELECT 'cooccurrence' AS method, rank FROM hidden LEFT JOIN ranked USING (user_id, item_id)
    UNION ALL SELECT 'popularity', rank FROM hidden LEFT JOIN popular USING (user_id, item_id)
)
SELECT method, count(*) AS users, count(*) FILTER (rank <= 10) AS hits, hits / users AS hit_rate,
       avg(if(rank <= 10, 1 / rank, 0)) AS mrr
FROM outcomes GROUP BY method
"""

SIMILAR_ITEMS = f"""
{_WITH_STAGES},
audiences AS (SELECT item_id AS id, count(*) AS raters FROM rated GROUP BY ALL),
scored AS (
    SELECT p.*, n / (a.raters + b.raters - n) AS similarity
    FROM pairs p JOIN audiences a ON a.id = item_id JOIN audiences b ON b.id = other_id
    WHERE item_id <> other_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_id) AS rank,
       other_id, n, similarity
FROM scored QUALIFY rank <= 10
"""

ITEM_ASSOCIATION_RULES = f"""
{_WITH_STAGES},
everyone AS (SELECT count(DISTINCT user_id) AS size FROM rated),
triples AS (
    SELECT a.item_id AS first_id, b.item_id AS second_id, c.item_id AS then_id, count(*) AS users
    FROM rated a JOIN rated b USING (user_id) JOIN rated c USING (user_id)
    WHERE a.item_id < b.item_id AND c.item_id NOT IN (a.item_id, b.item_id) GROUP BY ALL
)
SELECT t.*, users / given.n AS confidence,
       confidence / (outcome.n / (SELECT size FROM everyone)) AS lift
FROM triples t
JOIN pairs given ON given.item_id = first_id AND given.other_id = second_id
JOIN pairs outcome ON outcome.item_id = then_id AND outcome.other_id = then_id
WHERE users >= 3 AND users * 100 >= (SELECT size FROM everyone) AND users * 2 >= given.n
"""

LATEST_RATINGS_UPSERT = f"""
SELECT user_id, item_id, rating, rated_epoch FROM ({VALID_RATINGS})
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY rated_epoch DESC NULLS LAST, rating DESC) = 1
"""
