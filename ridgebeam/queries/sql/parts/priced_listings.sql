WITH RECURSIVE {{current_listings}},
input AS (SELECT listing_id AS id, * FROM current_listings),
{{newest_model}},
{{tree_walks}}
SELECT listing_id, revision, model_id, prediction FROM predictions JOIN input USING (id)
