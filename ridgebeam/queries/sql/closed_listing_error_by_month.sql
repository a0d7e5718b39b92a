WITH RECURSIVE {{current_listings}},
{{current_closings}},
input AS (
    SELECT listing_id AS id, current_listings.*, sale_price, closed_at
    FROM current_listings JOIN current_closings USING (listing_id)
    WHERE isfinite(sale_price) AND closed_at IS NOT NULL
),
{{newest_model}},
{{tree_walks}}
SELECT
    date_trunc('month', closed_at)::DATE AS month_start,
    count(*) AS n,
    avg(sale_price) AS mean_price,
    avg(prediction) AS mean_prediction,
    avg(abs(sale_price - prediction)) AS mae,
    sqrt(avg((sale_price - prediction) ** 2)) AS rmse
FROM predictions JOIN input USING (id)
GROUP BY month_start
