WITH {{encoded_homes}},
{{current_listings}},
listed AS (
    WITH input AS (SELECT listing_id AS id, * FROM current_listings)
    {{levels_of_input}}
)
SELECT id AS listing_id, source_column, category, slot - 31 AS indicator_no
FROM listed LEFT JOIN feature_map USING (source_column, category)
