WITH {{pairs}}
SELECT
    a.run_id AS run_a,
    b.run_id AS run_b,
    count(*) AS n,
    sqrt(avg(a.e * a.e)) AS rmse_a,
    sqrt(avg(b.e * b.e)) AS rmse_b,
    count(*) FILTER (abs(a.e) < abs(b.e)) AS a_closer,
    count(*) FILTER (abs(b.e) < abs(a.e)) AS b_closer,
    CASE WHEN count(DISTINCT a.prediction) > 1 AND count(DISTINCT b.prediction) > 1
        THEN corr(a.prediction, b.prediction) END AS prediction_r
FROM pairs AS a JOIN pairs AS b ON a.home_id = b.home_id AND a.run_id < b.run_id
GROUP BY a.run_id, b.run_id
