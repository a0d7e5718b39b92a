pairs AS (
    SELECT
        run_id, home_id, attempt, neighborhood, sale_price, prediction,
        coalesce(split_name, 'unknown') AS split_name,
        sale_price - prediction AS e
    FROM (
        SELECT DISTINCT ON (run_id, home_id) * FROM estimates
        ORDER BY run_id, home_id, attempt DESC
    )
    JOIN homes USING (home_id)
    WHERE isfinite(prediction) AND isfinite(sale_price)
)
