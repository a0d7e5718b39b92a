WITH {{encoded_homes}}
SELECT * FROM feature_map
