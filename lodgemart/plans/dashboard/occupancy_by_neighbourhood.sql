SELECT neighbourhood, count(*) AS listings,
       count(occupancy_rate_calc) AS tracked_listings,
       avg(occupancy_rate_calc) AS avg_occupancy,
       avg((occupancy_rate_calc = 0)::INT) AS zero_occupancy_share,
       avg((price_clean IS NULL)::INT) AS unpriced_share,
       sum(revenue_estimate_calc) AS total_revenue
FROM valid_listings
GROUP BY ALL
