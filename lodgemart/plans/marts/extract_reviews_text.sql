SELECT id AS review_key, listing_id AS listing_key, date_id, comments
FROM clean_detailed_reviews
WHERE comments IS NOT NULL
