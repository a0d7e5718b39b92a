WITH cells AS (
    SELECT home_id, name, CASE WHEN isfinite(x) THEN x END AS x
    FROM (
        SELECT home_id, COLUMNS(* EXCLUDE home_id)::DOUBLE
        FROM (SELECT home_id, {{numeric_columns}}, sale_price FROM homes)
    ) UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE home_id)))
)
SELECT
    a.name AS column_a,
    b.name AS column_b,
    count(a.x + b.x) AS n,
    CASE WHEN isfinite(corr(a.x, b.x)) THEN corr(a.x, b.x) END AS pearson_r
FROM cells AS a JOIN cells AS b USING (home_id)
GROUP BY a.name, b.name
