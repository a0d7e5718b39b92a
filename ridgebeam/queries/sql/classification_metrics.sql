WITH {{picks}},
counted AS (
    SELECT *, unnest(list_distinct([true_class, top_index])) AS class_no
    FROM class_scores JOIN picks USING (score_id)
    WHERE true_class IS NOT NULL
),
per_class AS (
    SELECT
        classifier, class_no,
        count(*) FILTER (true_class = class_no) AS true_count,
        count(*) FILTER (top_index = class_no) AS predicted_count,
        count(*) FILTER (true_class = top_index) AS correct_count
    FROM counted
    GROUP BY classifier, class_no
)
SELECT
    *,
    coalesce(correct_count / nullif(predicted_count, 0), 0) AS class_precision,
    sum(correct_count) OVER overall / sum(true_count) OVER overall AS accuracy
FROM per_class
WINDOW overall AS (PARTITION BY classifier)
