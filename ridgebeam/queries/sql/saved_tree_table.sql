WITH RECURSIVE links AS (
    SELECT model_id, tree_no, node_no AS parent_no, left_no AS node_no, 'L' AS step FROM model_nodes
    UNION ALL
    SELECT model_id, tree_no, node_no, right_no, 'R' FROM model_nodes
),
paths AS (
    SELECT model_id, tree_no, node_no, '' AS branch_path FROM model_nodes WHERE node_no = 0
    UNION ALL
    SELECT model_id, tree_no, links.node_no, branch_path || step
    FROM paths JOIN links USING (model_id, tree_no)
    WHERE parent_no = paths.node_no
)
SELECT
    model_id, tree_no, node_no, parent_no,
    length(branch_path)::INT AS depth,
    branch_path, source_column, category,
    min_value + threshold * CASE WHEN max_value = min_value THEN 1 ELSE max_value - min_value END
        AS raw_threshold,
    leaf_value
FROM model_nodes
LEFT JOIN links USING (model_id, tree_no, node_no)
LEFT JOIN paths USING (model_id, tree_no, node_no)
LEFT JOIN model_features USING (model_id, slot)
