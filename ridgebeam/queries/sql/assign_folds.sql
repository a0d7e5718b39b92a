SELECT
    home_id,
    row_number() OVER (ORDER BY home_id) - 1 AS row_no,
    (ntile(3) OVER (ORDER BY home_id) - 1)::INT AS fold_no
FROM homes
WHERE isfinite(sale_price)
