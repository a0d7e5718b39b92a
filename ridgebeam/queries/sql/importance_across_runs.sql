WITH {{gain_shares}},
every_model AS (
    SELECT source_column, unnest((SELECT list(model_id) FROM saved_models)) AS model_id
    FROM (SELECT DISTINCT source_column FROM model_features)
),
sources AS (
    SELECT source_column, model_id, coalesce(sum(importance), 0) AS importance
    FROM every_model LEFT JOIN shares USING (source_column, model_id)
    GROUP BY source_column, model_id
)
SELECT
    source_column,
    count(*) AS n_models,
    count(*) FILTER (importance > 0) AS n_using,
    avg(importance) AS mean_importance,
    stddev_pop(importance) AS sd_importance,
    max(importance) AS max_importance
FROM sources
GROUP BY source_column
