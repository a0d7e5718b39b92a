WITH {{current_listings}},
{{current_closings}}
SELECT listing_id, revision, neighborhood, gr_liv_area, closing_id, sale_price
FROM current_listings JOIN current_closings USING (listing_id)
WHERE isfinite(sale_price)
