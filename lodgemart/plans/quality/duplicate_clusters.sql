WITH RECURSIVE links AS (
    SELECT unnest([id_1, id_2]) AS id, unnest([id_2, id_1]) AS other
    FROM matching_rows
    WHERE id_1 <> id_2
), reachable AS (
    SELECT id, id AS other FROM links
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
)
SELECT id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
FROM reachable
GROUP BY id
