"""Reference DuckDB SQL for the family queries."""

from batchlens.plans.sql_parts import trim_sql

_LINKS_CTE = f"""
links AS (
    SELECT * FROM (
        SELECT {trim_sql("child")} AS child, {trim_sql("parent")} AS parent FROM family_links
    ) WHERE child <> '' AND parent <> ''
)"""

GRANDPARENT_PAIRS = f"""
WITH {_LINKS_CTE}
SELECT a.child AS grandchild, b.parent AS grandparent
FROM links a JOIN links b ON a.parent = b.child
"""

SIBLING_PAIRS = f"""
WITH {_LINKS_CTE}, proper AS (SELECT DISTINCT * FROM links WHERE child <> parent)
SELECT a.child AS person, b.child AS sibling, count(*) AS shared_parents
FROM proper a JOIN proper b ON a.parent = b.parent AND a.child < b.child GROUP BY ALL
"""

ANCESTOR_CLOSURE = f"""
WITH RECURSIVE {_LINKS_CTE},
closure(person, ancestor, generations) USING KEY (person, ancestor) AS (
    SELECT DISTINCT child, parent, 1 FROM links
    UNION ALL
    SELECT DISTINCT c.person, l.parent, c.generations + 1
    FROM closure c JOIN links l ON l.child = c.ancestor
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.closure k WHERE k.person = c.person AND k.ancestor = l.parent)
)
SELECT * FROM closure
"""

FAMILY_GROUPS = f"""
WITH RECURSIVE {_LINKS_CTE},
ties AS (SELECT child AS a, parent AS b FROM links UNION SELECT parent, child FROM links),
named(person, family) USING KEY (person) AS (
    SELECT DISTINCT a, a FROM ties
    UNION ALL
    SELECT t.b, min(n.family)
    FROM named n JOIN ties t ON t.a = n.person JOIN recurring.named k ON k.person = t.b
    WHERE n.family < k.family GROUP BY t.b
)
SELECT person, family, count(*) OVER (PARTITION BY family) AS members FROM named
"""

FAMILY_GENERATIONS = f"""
WITH RECURSIVE {_LINKS_CTE},
marked AS MATERIALIZED (
    SELECT DISTINCT child, parent, person IS NOT NULL AS circular
    FROM links LEFT JOIN ({ANCESTOR_CLOSURE}) ON person = parent AND ancestor = child
),
people AS (
    SELECT person, count(*) FILTER (person = child AND NOT circular) AS parents,
           bool_or(circular) AS on_cycle
    FROM (SELECT *, unnest([child, parent]) AS person FROM marked) GROUP BY person
),
descents AS (
    SELECT person, 0 AS depth FROM people
    UNION SELECT child, depth + 1 FROM descents JOIN marked ON parent = person AND NOT circular
)
SELECT person, max(depth) AS generation, parents, on_cycle
FROM people JOIN descents USING (person) GROUP BY ALL
"""
