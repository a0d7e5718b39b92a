WITH {{sparse_rows}},
dense AS (
    SELECT split_name, slot, coalesce(feature_values[list_position(slots, slot)], 0) AS amount
    FROM (SELECT *, unnest(range(585))::INT AS slot FROM sparse_rows)
)
SELECT
    split_name, slot,
    count(*) AS n_rows,
    count(*) FILTER (amount != 0) AS non_zero,
    min(amount) AS min_value,
    max(amount) AS max_value,
    avg(amount) AS mean_value
FROM dense
GROUP BY ALL
