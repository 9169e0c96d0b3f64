SELECT listing_id,
       count(*) FILTER (available IN ('t', 'f')) AS days_tracked,
       count(*) FILTER (available = 'f') AS days_booked,
       round_even(days_booked / nullif(days_tracked, 0) * 1e4, 0) / 1e4 AS occupancy_rate_calc
FROM calendar
GROUP BY listing_id
