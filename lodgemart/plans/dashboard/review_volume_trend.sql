SELECT year(date)::INT AS year, month(date)::INT AS month, count(*) AS review_count,
       date_trunc('month', date)::DATE AS period
FROM valid_listings
JOIN clean_detailed_reviews ON listing_id = valid_listings.id
WHERE date IS NOT NULL
GROUP BY ALL
