WITH known AS (SELECT DISTINCT id AS known_id FROM listings_detailed)
SELECT fact_table, key_column, total_rows, orphan_rows
FROM (
    SELECT 'fact_calendar' AS fact_table, count(*) AS total_rows,
           count(*) - count(known_id) AS listing_key, count(*) - count(date) AS date_id
    FROM clean_days
    LEFT JOIN known ON known_id = listing_id
    UNION ALL
    SELECT 'fact_reviews', count(*), count(*) - count(known_id), count(*) - count(date)
    FROM clean_detailed_reviews
    LEFT JOIN known ON known_id = listing_id
) UNPIVOT (orphan_rows FOR key_column IN (listing_key, date_id))
