WITH {{pairs}}
SELECT run_id, split_name, count(*) AS n, median(abs(e)) AS median_abs_error
FROM pairs
GROUP BY run_id, split_name
