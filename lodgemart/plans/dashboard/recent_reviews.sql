SELECT review_key, review_date, listing_name, neighbourhood,
       if(length(text) > 280, text[:280] || '…', text) AS excerpt
FROM (
    SELECT reviews.id AS review_key, date AS review_date, name AS listing_name, neighbourhood,
           regexp_replace(comments, '<br[\pZ\s\v\x85]*/?>', repeat(chr(10), 2), 'g') AS text
    FROM valid_listings
    JOIN clean_detailed_reviews AS reviews ON listing_id = valid_listings.id
    WHERE comments IS NOT NULL
)
ORDER BY review_date DESC NULLS LAST, review_key, listing_name, neighbourhood, excerpt
LIMIT 10
