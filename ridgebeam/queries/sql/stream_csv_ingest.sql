WITH {{sales_fields}}
SELECT line_id, file_name, home_id IS NOT NULL AS accepted, home_id, neighborhood, sale_price
FROM csv_lines LEFT JOIN sales USING (line_id)
WHERE line_no > 0
