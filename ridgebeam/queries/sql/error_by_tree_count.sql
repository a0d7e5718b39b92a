WITH RECURSIVE input AS (SELECT home_id AS id, * FROM homes WHERE isfinite(sale_price)),
{{newest_model}},
{{tree_walks}},
errors AS (
    SELECT
        tree_no + 1 AS tree_count,
        sale_price - base_score - sum(leaf_value) OVER (PARTITION BY id ORDER BY tree_no) AS e
    FROM leaves JOIN models USING (model_id) JOIN input USING (id)
)
SELECT
    tree_count,
    count(*) AS n,
    sqrt(avg(e * e)) AS rmse,
    avg(abs(e)) AS mae,
    row_number() OVER (ORDER BY round(rmse, 2), tree_count) = 1 AS is_best
FROM errors
GROUP BY tree_count
