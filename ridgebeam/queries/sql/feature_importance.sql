WITH {{newest_model}},
{{gain_shares}}
SELECT model_id, slot, feature_name, importance FROM shares SEMI JOIN models USING (model_id)
