SELECT year(date)::INT AS year, month(date)::INT AS month, monthname(date) AS month_name,
       count(*) FILTER (available) / count(*) AS availability_rate, count(*) AS n,
       strftime(date, '%b %Y') AS period
FROM valid_listings
JOIN clean_days ON listing_id = id
WHERE date IS NOT NULL
GROUP BY ALL
