SELECT accommodates, avg(price_clean) AS avg_price, count(*) AS n
FROM valid_listings
WHERE price_clean IS NOT NULL
GROUP BY ALL
