-- Sends every row of "input" through every tree of "models".
{{input_cells}},
nodes AS (SELECT * FROM model_nodes SEMI JOIN models USING (model_id)),
used AS (SELECT * FROM model_features SEMI JOIN nodes USING (model_id, slot)),
{{slot_values}},
visits AS (
    SELECT id, model_id, tree_no, node_no
    FROM (SELECT id, 0 AS node_no FROM input) JOIN nodes USING (node_no)
    UNION ALL
    SELECT id, model_id, tree_no, CASE WHEN amount < threshold THEN left_no ELSE right_no END
    FROM visits
    JOIN nodes USING (model_id, tree_no, node_no)
    LEFT JOIN slot_values USING (id, model_id, slot)
    WHERE coalesce(left_no, right_no) IS NOT NULL
),
leaves AS (
    SELECT id, model_id, tree_no, coalesce(sum(leaf_value), 0) AS leaf_value
    FROM visits JOIN nodes USING (model_id, tree_no, node_no)
    GROUP BY ALL
),
predictions AS (
    SELECT id, model_id, any_value(base_score) + sum(leaf_value) AS prediction
    FROM leaves JOIN models USING (model_id)
    GROUP BY id, model_id
)
