WITH {{current_listings}},
input AS (
    SELECT 'home ' || home_id AS id, * FROM homes
    UNION ALL BY NAME
    SELECT 'listing ' || listing_id AS id, * FROM current_listings
),
fitted AS (SELECT id FROM input WHERE home_id IS NOT NULL),
{{input_cells}},
{{encoding}},
cells AS (
    SELECT cell.*, slot, min_value, max_value
    FROM (FROM numbers UNION ALL BY NAME FROM levels) AS cell
    ANTI JOIN fitted USING (id)
    LEFT JOIN feature_map AS known
        ON known.source_column = cell.source_column
        AND known.category IS NOT DISTINCT FROM cell.category
),
unseen AS (
    SELECT source_column, first(category ORDER BY n DESC, category) AS top_unseen
    FROM (SELECT source_column, category, count(*) AS n FROM cells WHERE slot IS NULL GROUP BY ALL)
    GROUP BY source_column
)
SELECT
    source_column,
    count(*) AS n_listings,
    count(*) FILTER (x < min_value) AS below_count,
    count(*) FILTER (x > max_value) AS above_count,
    count(*) FILTER (slot IS NULL) AS unseen_count,
    any_value(top_unseen) AS top_unseen
FROM cells LEFT JOIN unseen USING (source_column)
GROUP BY source_column
