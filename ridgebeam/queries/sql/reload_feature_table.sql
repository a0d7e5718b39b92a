WITH {{feature_cells}},
cleaned AS (
    SELECT
        line_id, slot,
        slot = (SELECT max(slot) FROM header_names) AS is_label,
        CASE field
            WHEN 'inf' THEN 1.7976931348623157e308
            WHEN '-inf' THEN -1.7976931348623157e308
            ELSE coalesce(as_number, 0)
        END AS amount
    FROM feature_cells
),
labels AS (SELECT line_id, amount AS label FROM cleaned WHERE is_label)
SELECT
    line_id, slot,
    regexp_replace(replace(header_name, ',', 'comma'), '[()\[\]]', '_', 'g') AS feature_name,
    amount AS feature_value,
    label
FROM cleaned JOIN header_names USING (slot) JOIN labels USING (line_id)
WHERE amount != 0 AND NOT is_label
