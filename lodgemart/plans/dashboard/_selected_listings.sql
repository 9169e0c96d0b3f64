WITH reduced AS (
    SELECT * REPLACE (list_distinct(regions) AS regions,
                      list_distinct(neighbourhoods) AS neighbourhoods,
                      list_distinct(room_types) AS room_types,
                      list_distinct(property_types) AS property_types)
    FROM dashboard_filters
), menus AS (
    SELECT filter_id,
           list_distinct(list(region)) AS all_regions,
           list_distinct(list(neighbourhood) FILTER (
               coalesce(len(regions), 0) = 0 OR list_contains(regions, region)
           )) AS all_neighbourhoods,
           list_distinct(list(room_type)) AS all_room_types,
           list_distinct(list(property_type)) AS all_property_types
    FROM valid_listings, reduced
    GROUP BY filter_id
)
SELECT filter_id, valid_listings.*
FROM reduced
LEFT JOIN menus USING (filter_id)
JOIN valid_listings
  ON (coalesce(len(regions) = 0 OR list_has_all(regions, all_regions), true)
      OR list_contains(regions, region))
 AND (coalesce(len(neighbourhoods) = 0 OR list_has_all(neighbourhoods, all_neighbourhoods), true)
      OR list_contains(neighbourhoods, neighbourhood))
 AND (coalesce(len(room_types) = 0 OR list_has_all(room_types, all_room_types), true)
      OR list_contains(room_types, room_type))
 AND (coalesce(len(property_types) = 0 OR list_has_all(property_types, all_property_types), true)
      OR list_contains(property_types, property_type))
 AND CASE host_type WHEN 'Superhosts only' THEN host_is_superhost = 't'
                    WHEN 'Non-superhosts only' THEN host_is_superhost = 'f'
                    ELSE true END
 AND (price_clean BETWEEN price_lo AND price_hi) IS NOT false
 AND (review_scores_rating BETWEEN rating_lo AND rating_hi) IS NOT false
 AND (accommodates BETWEEN accommodates_lo AND accommodates_hi) IS NOT false
