-- Every cell of the raw tables, as text.
SELECT 'listings_summary' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM listings_summary)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'listings_detailed' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM listings_detailed)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'reviews_summary' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM reviews_summary)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'reviews_detailed' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM reviews_detailed)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'calendar' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM calendar)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'neighbourhoods' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM neighbourhoods)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'neighbourhoods_geo' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM neighbourhoods_geo)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
