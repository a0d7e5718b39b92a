-- Fits on the ids in "fitted", and encodes all of "numbers" and "levels".
feature_map AS (
    SELECT
        (row_number() OVER (ORDER BY column_no, category) - 1)::INT AS slot,
        source_column, category, row_count, min_value, max_value
    FROM (
        SELECT source_column, count(*) AS row_count, min(x) AS min_value, max(x) AS max_value
        FROM numbers SEMI JOIN fitted USING (id)
        GROUP BY source_column
        UNION ALL BY NAME
        SELECT source_column, category, count(*) AS row_count
        FROM levels SEMI JOIN fitted USING (id)
        GROUP BY source_column, category
    )
    JOIN home_columns ON column_name = source_column
),
encoded AS (
    SELECT id, slot, (x - min_value) / coalesce(nullif(max_value - min_value, 0), 1) AS amount
    FROM numbers JOIN feature_map USING (source_column)
    UNION ALL
    SELECT id, slot, 1 FROM levels JOIN feature_map USING (source_column, category)
),
vectors AS (
    SELECT
        id,
        (SELECT count(*)::INT FROM feature_map) AS width,
        coalesce(list(slot ORDER BY slot) FILTER (amount != 0), []) AS slots,
        coalesce(list(amount ORDER BY slot) FILTER (amount != 0), []) AS feature_values
    FROM encoded
    GROUP BY id
)
