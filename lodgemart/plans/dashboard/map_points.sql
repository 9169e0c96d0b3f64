SELECT id, latitude, longitude, price_clean, review_scores_rating, name, room_type, neighbourhood
FROM valid_listings
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
ORDER BY ALL NULLS LAST
LIMIT 5000
