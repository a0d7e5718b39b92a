WITH {{sales_fields}},
header AS (SELECT DISTINCT line_text, fields FROM sales_lines WHERE line_no = 0),
repeats AS (SELECT line_id FROM csv_lines SEMI JOIN header USING (line_text))
SELECT
    column_no::INT AS field_no,
    (SELECT fields FROM header)[column_no + 1] AS header_name,
    count(*) FILTER (is_missing) AS missing_count,
    count(as_integer) AS integer_count,
    count(as_number) - integer_count AS decimal_count,
    count(as_text) - count(as_number) AS text_count,
    CASE
        WHEN text_count > 0 THEN 'string'
        WHEN integer_count > 0 AND decimal_count = 0 THEN 'bigint'
        ELSE 'double'
    END AS inferred_type
FROM sales_fields ANTI JOIN repeats USING (line_id)
GROUP BY column_no
