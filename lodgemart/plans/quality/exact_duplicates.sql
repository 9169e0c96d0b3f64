SELECT id, name, latitude, longitude, 'exact' AS duplicate_type
FROM listings_detailed
QUALIFY count(*) OVER (PARTITION BY id) > 1
