WITH noted AS (
    SELECT target_table, city, source_file, ingested_at,
           count(*) FILTER (status = 'success') AS successes,
           count(*) FILTER (status IS DISTINCT FROM 'success') AS other_entries,
           sum(row_count) FILTER (status = 'success')::BIGINT AS promised
    FROM load_ledger
    GROUP BY ALL
), stored AS (
    SELECT target_table, city, source_file, ingested_at, count(*) AS found
    FROM (
        SELECT 'calendar' AS target_table, city, source_file, ingested_at FROM calendar
        UNION ALL SELECT 'listings_detailed', city, source_file, ingested_at FROM listings_detailed
        UNION ALL SELECT 'listings_summary', city, source_file, ingested_at FROM listings_summary
        UNION ALL SELECT 'neighbourhoods', city, source_file, ingested_at FROM neighbourhoods
        UNION ALL SELECT 'neighbourhoods_geo', city, source_file, ingested_at FROM neighbourhoods_geo
        UNION ALL SELECT 'reviews_detailed', city, source_file, ingested_at FROM reviews_detailed
        UNION ALL SELECT 'reviews_summary', city, source_file, ingested_at FROM reviews_summary
    )
    GROUP BY ALL
)
SELECT target_table, city, source_file, ingested_at,
       coalesce(successes, 0) AS successes, coalesce(other_entries, 0) AS other_entries,
       coalesce(promised, 0) AS ledger_rows, coalesce(found, 0) AS stored_rows,
       stored_rows - ledger_rows AS difference, if(difference = 0, 'OK', 'MISMATCH') AS status
FROM noted FULL JOIN stored USING (target_table, city, source_file, ingested_at)
