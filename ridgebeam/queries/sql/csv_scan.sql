WITH {{sales_fields}},
numbers AS (
    FROM (SELECT line_id, column_name, as_number FROM good_fields)
    PIVOT (first(as_number) FOR column_name IN ({{numeric_columns}}))
),
texts AS (
    FROM (SELECT line_id, column_name, as_text FROM good_fields)
    PIVOT (first(as_text) FOR column_name IN ({{categorical_columns}}, yr_sold, remarks))
)
SELECT line_id, home_id, numbers.* EXCLUDE line_id, texts.* EXCLUDE line_id, sale_price
FROM sales JOIN numbers USING (line_id) JOIN texts USING (line_id)
