WITH {{encoded_homes}}
SELECT *
FROM (SELECT id AS home_id, source_column, amount FROM encoded JOIN feature_map USING (slot))
PIVOT (first(amount) FOR source_column IN ({{numeric_columns}}))
