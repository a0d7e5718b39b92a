WITH {{home_columns}},
revisions AS (
    SELECT DISTINCT ON (listing_id, revision)
        date_trunc('month', changed_at)::DATE AS month_start,
        {{numeric_columns}},
        {{categorical_columns}}
    FROM listings
)
SELECT
    month_start, column_name,
    count(*) AS row_count,
    count(*) FILTER (x IS NULL OR column_type = 'DOUBLE' AND x LIKE '%nan') AS missing_count,
    missing_count > 0 AS has_missing
FROM (SELECT month_start, COLUMNS(* EXCLUDE month_start)::VARCHAR FROM revisions)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE month_start)))
JOIN home_columns USING (column_name)
GROUP BY month_start, column_name
