SELECT year(date)::INT AS year, month(date)::INT AS month, count(*) AS n,
       avg(minimum_nights) AS mean_nights,
       quantile_cont(minimum_nights, 0.5) AS median_nights,
       quantile_cont(minimum_nights, 0.75) AS p75_nights
FROM clean_days
WHERE date IS NOT NULL AND minimum_nights IS NOT NULL
GROUP BY ALL
