WITH input AS (SELECT home_id AS id, * FROM homes),
{{input_cells}}
SELECT id AS home_id, * EXCLUDE id
FROM (FROM numbers PIVOT (first(x) FOR source_column IN ({{numeric_columns}})))
JOIN (FROM levels PIVOT (first(category) FOR source_column IN ({{categorical_columns}})))
    USING (id)
