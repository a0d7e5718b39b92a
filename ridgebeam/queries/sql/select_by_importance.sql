WITH input AS (SELECT home_id AS id, * FROM homes),
{{input_cells}},
{{newest_model}},
{{gain_shares}},
kept AS (FROM gains SEMI JOIN models USING (model_id) QUALIFY mean_gain >= avg(mean_gain) OVER ()),
used AS (FROM model_features SEMI JOIN kept USING (model_id, slot)),
{{slot_values}}
SELECT
    home_id,
    list(coalesce(amount, 0) ORDER BY slot) AS feature_values,
    CASE WHEN isfinite(sale_price) THEN sale_price END AS label
FROM slot_values JOIN input USING (id)
GROUP BY home_id, sale_price
