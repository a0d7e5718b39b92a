WITH {{sales_fields}},
fitted AS (SELECT line_id AS id FROM sales),
numbers AS (
    SELECT line_id AS id, column_name AS source_column, coalesce(as_number, 0) AS x
    FROM good_fields WHERE column_role = 'numeric'
),
levels AS (
    SELECT line_id AS id, column_name AS source_column, coalesce(as_text, 'unknown') AS category
    FROM good_fields WHERE column_role = 'categorical'
),
{{encoding}}
SELECT
    line_id, slot,
    concat_ws('_', source_column, category) AS feature_name,
    amount AS feature_value,
    sale_price
FROM encoded JOIN feature_map USING (slot) JOIN sales ON line_id = id
WHERE amount != 0
