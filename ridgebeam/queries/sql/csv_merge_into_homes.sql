WITH {{sales_fields}},
winners AS (
    SELECT DISTINCT ON (home_id) * FROM sales JOIN csv_lines USING (line_id)
    ORDER BY home_id, landed_at DESC, line_id DESC
)
SELECT
    home_id,
    CASE WHEN home_id IN (SELECT home_id FROM homes) THEN 'replaced' ELSE 'added' END AS outcome,
    line_id, neighborhood, gr_liv_area, sale_price
FROM winners
UNION ALL
SELECT home_id, 'kept', NULL, neighborhood, gr_liv_area, sale_price
FROM homes ANTI JOIN winners USING (home_id)
