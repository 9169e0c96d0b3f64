SELECT filter_id, id, neighbourhood_group_cleansed, neighbourhood_cleansed, room_type,
       property_type, host_is_superhost, price_clean, review_scores_rating, accommodates
FROM selected_listings
