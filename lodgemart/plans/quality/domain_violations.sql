UNPIVOT (
    SELECT count(*) FILTER (price < 0) AS "price >= 0",
           count(*) FILTER (latitude NOT BETWEEN 46 AND 47) AS "latitude in [46.0, 47.0]",
           count(*) FILTER (longitude NOT BETWEEN 6 AND 7.5) AS "longitude in [6.0, 7.5]",
           count(*) FILTER (minimum_nights <= 0) AS "minimum_nights > 0"
    FROM listings_summary
) ON COLUMNS(*) INTO NAME rule VALUE violations
