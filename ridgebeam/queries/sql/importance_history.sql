WITH {{gain_shares}},
runs AS (
    SELECT model_id, (row_number() OVER (ORDER BY saved_at, model_id))::INT AS run_no
    FROM saved_models
)
SELECT run_no, model_id, slot, feature_name, importance FROM shares JOIN runs USING (model_id)
