-- Every date text that is a real day written exactly yyyy-MM-dd.
SELECT text, TRY_CAST(text AS DATE) AS day
FROM (
    SELECT date AS text FROM calendar
    UNION SELECT date FROM reviews_detailed
    UNION SELECT date FROM reviews_summary
    UNION SELECT unnest([host_since, last_review]) FROM listings_summary
    UNION SELECT unnest([host_since, calendar_last_scraped, first_review, last_review])
    FROM listings_detailed
)
WHERE length(text) = 10 AND CAST(TRY_CAST(text AS DATE) AS VARCHAR) = text
