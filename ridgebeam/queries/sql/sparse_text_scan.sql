WITH {{sparse_rows}}
SELECT * FROM sparse_rows
