SELECT bin, lo + bin * (hi - lo) / 40 AS bin_lower, lo + (bin + 1) * (hi - lo) / 40 AS bin_upper,
       count(*) AS n
FROM (
    SELECT availability_365::DOUBLE AS x, min(x) OVER () AS lo, max(x) OVER () AS hi,
           if(hi = lo, 0, least(floor((x - lo) * 40 / (hi - lo)), 39))::INT AS bin
    FROM valid_listings
    WHERE availability_365 IS NOT NULL
)
GROUP BY ALL
