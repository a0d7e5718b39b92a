WITH {{picks}}
SELECT score_id, top_index, top_score, bottom_index
FROM class_scores LEFT JOIN picks USING (score_id)
