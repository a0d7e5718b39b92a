home_columns AS (
    SELECT
        column_name,
        column_no,
        column_type,
        CASE
            WHEN column_no = 0 THEN 'key'
            WHEN column_no <= 31 THEN 'numeric'
            WHEN column_no <= 78 THEN 'categorical'
            WHEN column_no = 81 THEN 'label'
            ELSE 'ignored'
        END AS column_role
    FROM (SELECT *, (row_number() OVER () - 1)::INT AS column_no FROM (DESCRIBE homes))
)
