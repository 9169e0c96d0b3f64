SELECT listing_id,
       day AS date,
       CASE available WHEN 't' THEN true WHEN 'f' THEN false END AS available,
       nightly.amount AS price_clean,
       adjusted.amount AS adjusted_price_clean,
       minimum_nights,
       maximum_nights,
       ingested_at
FROM calendar
LEFT JOIN parsed_days ON parsed_days.text = calendar.date
LEFT JOIN parsed_prices AS nightly ON nightly.text = price
LEFT JOIN parsed_prices AS adjusted ON adjusted.text = adjusted_price
