WITH {{pairs}}
SELECT
    run_id, split_name,
    count(*) AS n,
    max(abs(e)) AS max_error,
    avg(abs(e)) AS mae,
    avg(e * e) AS mse,
    sqrt(mse) AS rmse,
    round(1 - var_pop(e) / nullif(var_pop(sale_price), 0), 9) AS explained_variance,
    round(1 - mse / nullif(var_pop(sale_price), 0), 9) AS r2
FROM pairs
GROUP BY run_id, split_name
