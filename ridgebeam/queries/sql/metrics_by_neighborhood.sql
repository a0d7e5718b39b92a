WITH {{pairs}}
SELECT
    run_id,
    coalesce(neighborhood, 'unknown') AS neighborhood,
    count(*) AS n,
    avg(e) AS mean_error,
    avg(abs(e)) AS mae,
    sqrt(avg(e * e)) AS rmse,
    median(abs(e)) AS median_abs_error
FROM pairs
WHERE split_name = 'test'
GROUP BY 1, 2
