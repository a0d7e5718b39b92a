{{home_columns}},
numbers AS ({{numbers_of_input}}),
levels AS ({{levels_of_input}})
