WITH {{pairs}}
SELECT run_id, split_name, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM pairs
GROUP BY run_id, split_name
