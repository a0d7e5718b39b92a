WITH {{stable_sides}},
input AS (SELECT home_id AS id, * FROM homes),
fitted AS (SELECT home_id AS id FROM sides WHERE split_name = 'train'),
{{input_cells}},
{{encoding}}
SELECT home_id, split_name, width, slots, feature_values FROM vectors JOIN sides ON home_id = id
