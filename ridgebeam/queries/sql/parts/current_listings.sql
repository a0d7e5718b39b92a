current_listings AS (
    SELECT DISTINCT ON (listing_id) * FROM listings ORDER BY listing_id, revision DESC
)
