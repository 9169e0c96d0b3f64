SELECT 'listing_without_neighbourhood' AS issue, NULL AS neighbourhood_name, count(*) AS listings
FROM listing_rows
WHERE neighbourhood_id IS NULL
UNION ALL
SELECT 'neighbourhood_without_group', neighbourhood_name, listing_density
FROM neighbourhood_rows
WHERE neighbourhood_group IS NULL
