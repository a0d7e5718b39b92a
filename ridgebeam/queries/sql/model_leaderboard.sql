WITH RECURSIVE input AS (SELECT home_id AS id, * FROM homes WHERE isfinite(sale_price)),
models AS (FROM saved_models),
{{tree_walks}}
SELECT
    model_id,
    count(*) AS n,
    sqrt(avg((sale_price - prediction) ** 2)) AS rmse,
    avg(abs(sale_price - prediction)) AS mae,
    1 - avg((sale_price - prediction) ** 2) / nullif(var_pop(sale_price), 0) AS r2,
    (row_number() OVER (ORDER BY round(rmse, 2), model_id))::INT AS rank_no
FROM predictions JOIN input USING (id)
GROUP BY model_id
