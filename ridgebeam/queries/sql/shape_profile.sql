WITH {{encoded_homes}}
SELECT
    column_name, column_no,
    CASE column_type
        WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type)
    END AS data_type,
    column_role,
    (SELECT count(*) FROM homes) AS row_count,
    count(slot) AS encoded_width
FROM home_columns LEFT JOIN feature_map ON source_column = column_name
GROUP BY column_name, column_no, column_type, column_role
