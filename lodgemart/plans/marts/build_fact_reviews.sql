SELECT id AS review_key, listing_id AS listing_key, date_id, reviewer_id,
       length(comments)::INT AS comment_length
FROM clean_detailed_reviews
