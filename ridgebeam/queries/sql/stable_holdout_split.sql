WITH {{stable_sides}}
SELECT * FROM sides
