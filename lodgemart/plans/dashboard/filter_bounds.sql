SELECT min(price_clean) AS min_price, max(price_clean) AS max_price,
       min(review_scores_rating) AS min_rating, max(review_scores_rating) AS max_rating,
       min(accommodates) AS min_acc, max(accommodates) AS max_acc
FROM valid_listings
