gains AS (
    SELECT model_id, slot, feature_name, source_column, coalesce(avg(gain), 0) AS mean_gain
    FROM model_features LEFT JOIN model_nodes USING (model_id, slot)
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        coalesce(mean_gain / nullif(sum(mean_gain) OVER (PARTITION BY model_id), 0), 0)
            AS importance
    FROM gains
)
