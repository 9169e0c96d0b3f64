-- The longest common subsequence by the textbook table, filled one row at a time.
WITH RECURSIVE filled AS (
    SELECT DISTINCT name_1, name_2, 0 AS done, [0 FOR _ IN range(length(name_2) + 1)] AS lengths
    FROM near_rows
    UNION ALL
    SELECT name_1, name_2, done + 1, [list_max(best[:j]) FOR j IN range(1, len(best) + 1)]
    FROM (
        SELECT *, [0] || [greatest(lengths[j + 1], lengths[j] + (name_1[done + 1] = name_2[j])::INT)
                          FOR j IN range(1, len(lengths))] AS best
        FROM filled
        WHERE done < length(name_1)
    )
)
SELECT id_1, id_2, name_1, name_2,
       CASE WHEN name_1 = name_2 THEN 100
            ELSE round_even(200 * lengths[-1] / length(name_1 || name_2), 0)::INT
       END AS similarity_score
FROM near_rows
JOIN filled USING (name_1, name_2)
WHERE done = length(name_1) AND similarity_score >= 85
