SELECT count(*) AS total_listings,
       avg(price_clean) AS avg_price, avg(review_scores_rating) AS avg_rating,
       avg(if(host_is_superhost = 't', 1, 0)) AS superhost_pct,
       sum(revenue_estimate_calc) AS total_revenue, avg(occupancy_rate_calc) AS avg_occupancy
FROM valid_listings
