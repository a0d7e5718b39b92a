split_lines AS (SELECT *, {{line_fields}} AS fields FROM feature_lines),
header AS (SELECT any_value(fields) AS fields FROM split_lines WHERE line_no = 0),
header_names AS (
    SELECT (generate_subscripts(fields, 1) - 2)::INT AS slot, unnest(fields) AS header_name
    FROM header
),
feature_cells AS (
    SELECT *, {{field_number}} AS as_number
    FROM (
        SELECT line_id, (generate_subscripts(fields, 1) - 2)::INT AS slot, unnest(fields) AS field
        FROM split_lines
        WHERE line_no > 0 AND len(fields) = (SELECT len(fields) FROM header)
    )
    WHERE slot >= 0
)
