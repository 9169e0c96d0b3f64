SELECT * EXCLUDE (description, host_response_rate, minimum_nights, city, source_file, ingested_at)
FROM clean_listings
