SELECT host_name, count(*) AS num_listings, avg(price_clean) AS avg_price
FROM valid_listings
WHERE host_name IS NOT NULL
GROUP BY ALL
ORDER BY num_listings DESC, host_name
LIMIT 15
