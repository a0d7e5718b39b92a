slot_values AS MATERIALIZED (
    SELECT
        id, model_id, slot,
        CASE
            WHEN used.category IS NOT NULL THEN (cell.category = used.category)::DOUBLE
            WHEN max_value = min_value THEN x - min_value
            ELSE (x - min_value) / (max_value - min_value)
        END AS amount
    FROM (FROM numbers UNION ALL BY NAME FROM levels) AS cell JOIN used USING (source_column)
)
