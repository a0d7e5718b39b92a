WITH input AS (SELECT home_id AS id, * FROM homes WHERE isfinite(sale_price)),
fitted AS (SELECT id FROM input),
{{input_cells}},
{{encoding}},
used AS (SELECT 0 AS model_id, * FROM feature_map),
{{slot_values}}
SELECT
    slot, source_column, category,
    CASE WHEN min(amount) < max(amount) AND min(sale_price) < max(sale_price)
        THEN corr(amount, sale_price) END AS pearson_r
FROM slot_values JOIN input USING (id) JOIN feature_map USING (slot)
GROUP BY slot, source_column, category
