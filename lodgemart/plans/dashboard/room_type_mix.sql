SELECT room_type, count(*) AS n FROM valid_listings GROUP BY ALL
