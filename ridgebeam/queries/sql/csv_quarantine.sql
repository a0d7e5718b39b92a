WITH {{sales_fields}},
first_faults AS (SELECT DISTINCT ON (line_id) * FROM bad_fields ORDER BY line_id, column_no)
SELECT
    line_id, file_name, line_no,
    CASE WHEN column_no IS NULL THEN 'shape' WHEN column_no = 0 THEN 'id' ELSE 'number' END
        AS reason,
    column_name AS bad_column,
    field AS bad_text
FROM csv_lines ANTI JOIN sales USING (line_id) LEFT JOIN first_faults USING (line_id)
WHERE line_no > 0
