SELECT room_type, year(date)::INT AS year,
       count(*) AS review_count, count(DISTINCT listing_id) AS listings
FROM valid_listings
JOIN clean_detailed_reviews ON listing_id = valid_listings.id
WHERE date IS NOT NULL
  AND room_type IN ('entire home/apt', 'private room', $$x') OR ('1'='1$$)
  AND (price_clean IS NULL OR price_clean BETWEEN 50 AND 500)
GROUP BY ALL
