SELECT listing_id, date, bool_or(available) AS is_available,
       min(minimum_nights) AS minimum_nights, max(maximum_nights) AS maximum_nights,
       count(*) AS source_rows, ingested_at
FROM clean_days
WHERE date IS NOT NULL
GROUP BY listing_id, date, ingested_at
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY listing_id, date)
