SELECT id, name, host_id, neighbourhood_cleansed, room_type, price_clean, review_scores_rating,
       number_of_reviews, flag_invalid,
       min(ingested_at) OVER (PARTITION BY id) AS first_seen,
       ingested_at AS last_seen
FROM clean_listings
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY ingested_at DESC, name, host_id, neighbourhood_cleansed, room_type, price_clean,
             review_scores_rating, number_of_reviews, flag_invalid
) = 1
