SELECT
    model_id, (row_number() OVER ranking)::INT AS rank_no, slot, feature_name,
    count(*) AS split_count
FROM model_nodes JOIN model_features USING (model_id, slot)
GROUP BY model_id, slot, feature_name
WINDOW ranking AS (PARTITION BY model_id ORDER BY count(*) DESC, feature_name, slot)
