"""DuckDB reference SQL for the matrix queries."""

_MATRICES_CTE = """
cells AS (
    SELECT matrix_tag = 'A' AS is_a, row_idx, col_idx, sum(cell_value) AS v FROM matrix_cells
    WHERE matrix_tag IS NOT NULL AND row_idx IS NOT NULL AND col_idx IS NOT NULL
      AND isfinite(cell_value)
    GROUP BY ALL
),
a AS (SELECT * FROM cells WHERE is_a),
b AS (SELECT * FROM cells WHERE NOT is_a)"""

_PRODUCT = """
SELECT a.row_idx, b.col_idx, sum(a.v * b.v) AS cell_value
FROM a JOIN b ON a.col_idx = b.row_idx GROUP BY ALL
"""

MATRIX_PRODUCT = f"WITH {_MATRICES_CTE} {_PRODUCT}"

MATRIX_PRODUCT_ZERO_FILLED = f"""
WITH {_MATRICES_CTE},
grid AS (
    SELECT row_idx, unnest((SELECT list(DISTINCT col_idx) FROM b)) AS col_idx
    FROM (SELECT DISTINCT row_idx FROM a)
)
SELECT row_idx, col_idx, coalesce(cell_value, 0) AS cell_value
FROM grid LEFT JOIN ({_PRODUCT}) USING (row_idx, col_idx)
"""

MATRIX_GRAM = f"""
WITH {_MATRICES_CTE}
SELECT l.col_idx AS left_col, r.col_idx AS right_col, sum(l.v * r.v) AS dot
FROM a l JOIN a r ON l.row_idx = r.row_idx AND l.col_idx <= r.col_idx GROUP BY ALL
"""

_POWER_STEP = """
x{after} AS MATERIALIZED (
    SELECT row_idx AS idx, coalesce(y / nullif(max(abs(y)) OVER (), 0), 0) AS weight
    FROM (SELECT row_idx, sum(v * weight) AS y FROM a JOIN x{before} ON idx = col_idx GROUP BY ALL)
)"""

MATRIX_POWER_ITERATION = f"""
WITH {_MATRICES_CTE},
x0 AS (SELECT row_idx AS idx, 1::DOUBLE AS weight FROM a UNION SELECT col_idx, 1 FROM a),
{",".join(_POWER_STEP.format(before=step, after=step + 1) for step in range(10))}
SELECT idx, coalesce(x10.weight, 0) AS weight FROM x0 LEFT JOIN x10 USING (idx)
"""
