SELECT id, source_column, CASE WHEN isfinite(x) THEN x ELSE 0 END AS x
FROM (SELECT id, COLUMNS(* EXCLUDE id)::DOUBLE FROM (SELECT id, {{numeric_columns}} FROM input))
    UNPIVOT INCLUDE NULLS (x FOR source_column IN (COLUMNS(* EXCLUDE id)))
