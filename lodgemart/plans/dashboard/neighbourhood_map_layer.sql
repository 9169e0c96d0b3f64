SELECT place AS neighbourhood, geometry, coalesce(listings, 0) AS listings, median_price
FROM neighbourhoods_geo
LEFT JOIN parsed_labels ON text = try(properties ->> 'neighbourhood')
LEFT JOIN (
    SELECT neighbourhood AS place, count(*) AS listings, median(price_clean) AS median_price
    FROM valid_listings
    GROUP BY ALL
) USING (place)
