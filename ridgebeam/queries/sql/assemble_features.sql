WITH {{encoded_homes}}
SELECT
    home_id, width, slots, feature_values,
    CASE WHEN isfinite(sale_price) THEN sale_price END AS label
FROM vectors JOIN input USING (id)
