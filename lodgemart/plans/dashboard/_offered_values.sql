SELECT DISTINCT filter_id, facet, value
FROM dashboard_filters
JOIN (
    SELECT DISTINCT region,
           unnest(['region', 'neighbourhood', 'room_type', 'property_type']) AS facet,
           unnest([region, neighbourhood, room_type, property_type]) AS value
    FROM valid_listings
) ON facet <> 'neighbourhood' OR coalesce(len(regions), 0) = 0 OR list_contains(regions, region)
WHERE value IS NOT NULL
