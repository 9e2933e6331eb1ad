"""Reference DuckDB SQL for the call queries."""

_CALLS_CTE = """
calls AS (
    SELECT split_part(line, ' ', 1) AS caller, split_part(line, ' ', 2) AS callee FROM call_lines
    WHERE regexp_full_match(line, '[^ ]+ [^ ]+') AND caller <> callee
),
neighbours AS (SELECT caller AS a, callee AS b FROM calls UNION SELECT callee, caller FROM calls)"""

CALLER_INDEX = """
WITH pairs AS (
    SELECT split_part(line, ' ', 1) AS caller,
           if(contains(line, ' '), substr(line, strpos(line, ' ') + 1), '') AS callee
    FROM call_lines
)
SELECT callee, string_agg(caller, ',' ORDER BY caller) AS callers FROM pairs GROUP BY callee
"""

TOP_CALLERS_PER_CALLEE = f"""
WITH {_CALLS_CTE}, counts AS (SELECT callee, caller, count(*) AS n FROM calls GROUP BY ALL)
SELECT callee, row_number() OVER (PARTITION BY callee ORDER BY n DESC, caller) AS rank, caller,
       n AS calls, n / sum(n) OVER (PARTITION BY callee) AS share
FROM counts QUALIFY rank <= 3
"""

CONTACT_SUGGESTIONS = f"""
WITH {_CALLS_CTE},
contacts AS (SELECT caller AS a, callee AS b FROM calls INTERSECT SELECT callee, caller FROM calls),
candidates AS (
    SELECT x.a, y.b, count(*) AS common FROM contacts x JOIN contacts y ON x.b = y.a
    WHERE x.a <> y.b GROUP BY ALL
)
SELECT a AS phone, row_number() OVER (PARTITION BY a ORDER BY common DESC, b) AS rank,
       b AS candidate, common
FROM candidates ANTI JOIN neighbours USING (a, b) QUALIFY rank <= 5
"""

CALL_TRIANGLES = f"""
WITH {_CALLS_CTE},
degrees AS (SELECT a, count(*) AS degree FROM neighbours GROUP BY a),
closed AS (
    SELECT x.a, count(*) AS n
    FROM neighbours x JOIN neighbours y ON x.a = y.a AND x.b < y.b
    JOIN neighbours z ON z.a = x.b AND z.b = y.b GROUP BY x.a
)
SELECT a AS phone, degree, coalesce(n, 0) AS triangles,
       if(degree > 1, 2 * coalesce(n, 0) / (degree * (degree - 1)), 0) AS clustering
FROM degrees LEFT JOIN closed USING (a)
"""

CALL_HOP_DISTANCES = f"""
WITH RECURSIVE {_CALLS_CTE},
widest AS (
    SELECT caller FROM calls GROUP BY caller ORDER BY count(DISTINCT callee) DESC, caller LIMIT 1
),
reached(phone, hops, via) USING KEY (phone) AS (
    SELECT caller, 0, NULL::VARCHAR FROM widest
    UNION ALL
    SELECT n.b, min(r.hops) + 1, min(r.phone) FROM reached r JOIN neighbours n ON n.a = r.phone
    WHERE n.b NOT IN (SELECT phone FROM recurring.reached) GROUP BY n.b
)
SELECT * FROM (SELECT DISTINCT a AS phone FROM neighbours) LEFT JOIN reached USING (phone)
"""
