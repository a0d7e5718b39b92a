WITH input AS (SELECT DISTINCT listing_id || '/' || revision AS id, * FROM listings),
fitted AS (SELECT id FROM input),
{{input_cells}},
{{encoding}}
SELECT * FROM feature_map
