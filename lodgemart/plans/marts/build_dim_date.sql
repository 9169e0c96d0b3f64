SELECT full_date,
       strftime(full_date, '%Y%m%d')::INT AS date_id,
       day(full_date)::INT AS day,
       month(full_date)::INT AS month,
       monthname(full_date) AS month_name,
       quarter(full_date)::INT AS quarter,
       year(full_date)::INT AS year,
       dayname(full_date) AS day_of_week,
       isodow(full_date) > 5 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS full_date
    FROM (SELECT date FROM clean_days UNION SELECT date FROM clean_detailed_reviews)
)
