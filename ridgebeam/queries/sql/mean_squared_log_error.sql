WITH {{pairs}},
logged AS (
    SELECT
        *,
        CASE WHEN least(sale_price, prediction) >= 0
            THEN ln(1 + sale_price) - ln(1 + prediction) END AS log_error
    FROM pairs
)
SELECT
    run_id, split_name,
    count(log_error) AS n_used,
    count(*) - n_used AS n_negative,
    avg(log_error ** 2) AS msle,
    sqrt(msle) AS rmsle
FROM logged
GROUP BY run_id, split_name
