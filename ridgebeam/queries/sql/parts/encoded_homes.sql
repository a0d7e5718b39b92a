input AS (SELECT home_id AS id, * FROM homes),
fitted AS (SELECT id FROM input),
{{input_cells}},
{{encoding}}
