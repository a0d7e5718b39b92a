WITH {{current_listings}},
{{current_closings}}
SELECT
    listing_id,
    CASE WHEN revision IS NULL THEN 'label' WHEN closing_id IS NULL THEN 'features' ELSE 'both' END
        AS found_in,
    revision, neighborhood, gr_liv_area, closing_id, sale_price
FROM current_listings FULL JOIN current_closings USING (listing_id)
