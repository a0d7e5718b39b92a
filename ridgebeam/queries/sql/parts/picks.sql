picks AS (
    SELECT
        score_id,
        first(place ORDER BY score DESC, place) AS top_index,
        max(score) AS top_score,
        first(place ORDER BY score, place) AS bottom_index
    FROM (
        SELECT score_id, unnest(scores) AS score, (generate_subscripts(scores, 1) - 1)::INT AS place
        FROM class_scores
    )
    WHERE NOT isnan(score)
    GROUP BY score_id
)
