SELECT neighbourhood_name,
       (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) / 2 AS median_price,
       listing_density,
       avg_rating
FROM (
    SELECT neighbourhood_cleansed AS neighbourhood_name,
           list(price_clean ORDER BY price_clean) FILTER (price_clean IS NOT NULL) AS prices,
           count(*) AS listing_density,
           avg(review_scores_rating) AS avg_rating
    FROM clean_listings
    GROUP BY neighbourhood_cleansed
)
