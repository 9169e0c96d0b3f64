SELECT reviews_detailed.* REPLACE (day AS date), CAST(strftime(day, '%Y%m%d') AS INT) AS date_id
FROM reviews_detailed
LEFT JOIN parsed_days ON text = date
