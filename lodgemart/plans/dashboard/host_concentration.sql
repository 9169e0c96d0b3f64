SELECT neighbourhood, count(*) AS hosts, sum(holding)::BIGINT AS listings,
       max(share) AS top_host_share,
       sum(if(holding > 1, share, 0)) AS multi_listing_share,
       sum(share * share) AS hhi
FROM (
    SELECT neighbourhood, count(DISTINCT id) AS holding,
           holding / sum(holding) OVER (PARTITION BY neighbourhood) AS share
    FROM valid_listings
    WHERE host_id IS NOT NULL
    GROUP BY neighbourhood, host_id
)
GROUP BY ALL
