-- Every two named rows within 0.001 degrees on both axes, the one that sorts first on the left.
WITH located AS (
    SELECT id, name, latitude, longitude,
           row_number() OVER (ORDER BY id, name, latitude, longitude) AS position
    FROM listings_detailed
    WHERE name IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
)
SELECT a.id AS id_1, b.id AS id_2, a.name AS name_1, b.name AS name_2,
       abs(a.latitude - b.latitude) AS latitude_gap,
       abs(a.longitude - b.longitude) AS longitude_gap
FROM located AS a
JOIN located AS b ON b.latitude BETWEEN a.latitude - 0.002 AND a.latitude + 0.002
WHERE a.position < b.position AND latitude_gap < 0.001 AND longitude_gap < 0.001
