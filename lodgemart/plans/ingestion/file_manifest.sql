SELECT city, delivered_at, file_path AS source_file,
       octet_length(file_bytes) AS size_bytes, md5(file_bytes) AS file_hash,
       CASE file_path
           WHEN 'calendar.csv.gz' THEN 'calendar'
           WHEN 'listings.csv' THEN 'listings_summary'
           WHEN 'listings.csv.gz' THEN 'listings_detailed'
           WHEN 'neighbourhoods.csv' THEN 'neighbourhoods'
           WHEN 'neighbourhoods.geojson' THEN 'neighbourhoods_geo'
           WHEN 'reviews.csv' THEN 'reviews_summary'
           WHEN 'reviews.csv.gz' THEN 'reviews_detailed'
       END AS target_table
FROM export_files
WHERE NOT contains(file_path, '/')
