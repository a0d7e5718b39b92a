WITH {{pairs}}
SELECT
    run_id, split_name,
    count(*) AS n,
    CASE WHEN count(DISTINCT sale_price) > 1 AND count(DISTINCT prediction) > 1
        THEN corr(sale_price, prediction) END AS pearson_r
FROM pairs
GROUP BY run_id, split_name
