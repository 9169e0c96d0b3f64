SELECT region, count(*) AS listings,
       avg(price_clean) AS avg_price, avg(review_scores_rating) AS avg_rating
FROM valid_listings
GROUP BY ALL
