WITH {{feature_cells}}
SELECT
    slot, header_name,
    count(as_number) AS number_count,
    count(*) FILTER (field = 'inf') AS plus_inf_count,
    count(*) FILTER (field = '-inf') AS minus_inf_count,
    count(field) - number_count - plus_inf_count - minus_inf_count AS zero_filled_count,
    min(as_number) AS min_number,
    max(as_number) AS max_number
FROM header_names LEFT JOIN feature_cells USING (slot)
WHERE slot >= 0
GROUP BY slot, header_name
