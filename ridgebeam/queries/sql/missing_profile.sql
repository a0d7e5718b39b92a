WITH {{home_columns}}
SELECT
    column_name,
    count(*) AS row_count,
    count(*) FILTER (x IS NULL OR column_type = 'DOUBLE' AND x LIKE '%nan') AS missing_count,
    missing_count > 0 AS has_missing
FROM (SELECT COLUMNS(*)::VARCHAR FROM homes)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
JOIN home_columns USING (column_name)
GROUP BY column_name
