SELECT room_type, count(*) AS n, q1, median, q3,
       min(price_clean) FILTER (inside) AS whisker_low,
       max(price_clean) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT room_type, price_clean,
           quantile_cont(price_clean, 0.25) OVER room AS q1,
           quantile_cont(price_clean, 0.5) OVER room AS median,
           quantile_cont(price_clean, 0.75) OVER room AS q3,
           price_clean BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM valid_listings
    WHERE price_clean < 2000
    WINDOW room AS (PARTITION BY room_type)
)
GROUP BY ALL
