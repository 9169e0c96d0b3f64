SELECT date_trunc('month', date)::DATE AS period,
       count(DISTINCT id) AS review_count, count(*) AS delivered_rows
FROM clean_detailed_reviews
WHERE date IS NOT NULL AND listing_id IN (SELECT id FROM valid_listings)
GROUP BY ALL
