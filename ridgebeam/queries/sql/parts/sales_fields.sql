{{home_columns}},
sales_lines AS (SELECT *, {{line_fields}} AS fields FROM csv_lines),
sales_fields AS (
    SELECT
        *,
        field IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') AS is_missing,
        CASE WHEN NOT is_missing THEN field END AS as_text,
        CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS BIGINT) END
            AS as_integer,
        {{field_number}} AS as_number
    FROM (
        SELECT line_id, unnest(fields) AS field, generate_subscripts(fields, 1) - 1 AS column_no
        FROM sales_lines
        WHERE line_no > 0 AND len(fields) = 82
    )
    JOIN home_columns USING (column_no)
),
bad_fields AS (
    SELECT * FROM sales_fields
    WHERE column_role = 'key' AND as_integer IS NULL
        OR column_role IN ('numeric', 'label') AND as_number IS NULL AND NOT is_missing
),
good_fields AS (SELECT * FROM sales_fields ANTI JOIN bad_fields USING (line_id)),
sales AS (
    SELECT
        line_id,
        max(as_integer) FILTER (column_name = 'home_id') AS home_id,
        max(as_text) FILTER (column_name = 'neighborhood') AS neighborhood,
        max(as_number) FILTER (column_name = 'gr_liv_area') AS gr_liv_area,
        max(as_number) FILTER (column_name = 'sale_price') AS sale_price
    FROM good_fields
    GROUP BY line_id
)
