SELECT id, source_column, coalesce(x, 'unknown') AS category
FROM (
    SELECT id, COLUMNS(* EXCLUDE id)::VARCHAR FROM (SELECT id, {{categorical_columns}} FROM input)
) UNPIVOT INCLUDE NULLS (x FOR source_column IN (COLUMNS(* EXCLUDE id)))
