SELECT 'reviews_detailed' AS source_table, id, listing_id, date, reviewer_id
FROM clean_detailed_reviews
UNION ALL
SELECT 'reviews_summary', NULL, listing_id, day, NULL
FROM reviews_summary
LEFT JOIN parsed_days ON text = date
