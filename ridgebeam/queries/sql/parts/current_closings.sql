current_closings AS (
    SELECT DISTINCT ON (listing_id) * FROM closings
    WHERE listing_id IS NOT NULL
    ORDER BY listing_id, received_at DESC, closing_id DESC
)
