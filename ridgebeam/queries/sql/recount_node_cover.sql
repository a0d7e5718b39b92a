WITH RECURSIVE input AS (SELECT home_id AS id, * FROM homes),
{{newest_model}},
{{tree_walks}}
SELECT
    tree_no, node_no, cover,
    count(id) AS home_count,
    avg(sale_price) FILTER (isfinite(sale_price)) AS mean_price
FROM nodes LEFT JOIN visits USING (model_id, tree_no, node_no) LEFT JOIN input USING (id)
GROUP BY tree_no, node_no, cover
