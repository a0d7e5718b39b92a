WITH numbers AS (SELECT home_id, {{numeric_columns}} FROM homes),
levels AS (SELECT home_id, {{categorical_columns}} FROM homes)
SELECT *
FROM (SELECT home_id, COLUMNS(* EXCLUDE home_id)::DOUBLE FROM numbers)
JOIN (SELECT home_id, COLUMNS(* EXCLUDE home_id)::VARCHAR FROM levels) USING (home_id)
JOIN (SELECT home_id, sale_price FROM homes) USING (home_id)
