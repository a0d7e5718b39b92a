WITH numbers AS (SELECT home_id, {{numeric_columns}}, sale_price FROM homes),
cleaned AS (
    SELECT
        home_id, name,
        CASE
            WHEN isfinite(x) THEN x WHEN isinf(x) THEN sign(x) * 1.7976931348623157e308 ELSE 0
        END AS x
    FROM (SELECT home_id, COLUMNS(* EXCLUDE home_id)::DOUBLE FROM numbers)
        UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE home_id)))
)
SELECT * FROM cleaned PIVOT (first(x) FOR name IN ({{numeric_columns}}, sale_price))
