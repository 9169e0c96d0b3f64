SELECT listing_id, count(date) AS review_count_scraped,
       min(date) AS first_review_scraped, max(date) AS last_review_scraped
FROM clean_detailed_reviews
WHERE listing_id IS NOT NULL
GROUP BY listing_id
