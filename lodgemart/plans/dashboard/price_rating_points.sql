SELECT id, review_scores_rating, price_clean, room_type
FROM valid_listings
WHERE review_scores_rating IS NOT NULL AND price_clean < 2000
ORDER BY ALL NULLS LAST
LIMIT 3000
