SELECT bin, lo + bin * (hi - lo) / 50 AS bin_lower, lo + (bin + 1) * (hi - lo) / 50 AS bin_upper,
       count(*) AS n
FROM (
    SELECT price_clean::DOUBLE AS x, min(x) OVER () AS lo, max(x) OVER () AS hi,
           if(hi = lo, 0, least(floor((x - lo) * 50 / (hi - lo)), 49))::INT AS bin
    FROM valid_listings
    WHERE price_clean < 2000
)
GROUP BY ALL
