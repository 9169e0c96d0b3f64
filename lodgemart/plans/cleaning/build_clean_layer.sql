WITH counters (table_name, null_prices, invalid_rows) AS (
    SELECT 'listings_detailed', count(*) - count(price_clean), count(*) FILTER (flag_invalid)
    FROM clean_listings
    UNION ALL
    SELECT 'listings_summary', count(*) - count(price_clean), count(*) FILTER (flag_invalid)
    FROM clean_summaries
    UNION ALL
    SELECT 'calendar', count(*) - count(price_clean), NULL FROM clean_days
), incidental (table_name, column_name) AS (
    SELECT 'listings_detailed', unnest(['description', 'host_response_rate', 'minimum_nights'])
    UNION ALL
    SELECT 'listings_summary', unnest(['host_name', 'license'])
), dropped AS (
    SELECT table_name, string_agg(column_name, ',' ORDER BY column_name) AS names
    FROM raw_profile
    JOIN incidental USING (table_name, column_name)
    WHERE null_count = row_count
    GROUP BY ALL
)
SELECT DISTINCT table_name || '_clean' AS table_name, row_count,
       coalesce(names, '') AS dropped_columns, null_prices, invalid_rows
FROM raw_profile
LEFT JOIN dropped USING (table_name)
LEFT JOIN counters USING (table_name)
