SELECT id AS listing_key, host_id, host_name, host_is_superhost,
       hosts_time_as_host_years AS host_tenure_years,
       property_type, room_type, accommodates, bedrooms, beds,
       price_clean AS price_base,
       review_scores_rating AS rating_overall,
       neighbourhood_id,
       price_clean IS NOT NULL AS has_price,
       neighbourhood_name, neighbourhood_group
FROM clean_listings
LEFT JOIN neighbourhood_rows ON neighbourhood_name = neighbourhood_cleansed
