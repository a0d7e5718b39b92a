WITH {{gain_shares}},
sources AS (
    SELECT model_id, source_column, count(*)::INT AS n_slots, sum(importance) AS importance
    FROM shares
    GROUP BY model_id, source_column
)
SELECT *, (row_number() OVER ranking)::INT AS rank_no
FROM sources
WINDOW ranking AS (PARTITION BY model_id ORDER BY round(importance, 9) DESC, source_column)
