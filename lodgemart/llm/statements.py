"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

URL_VERDICTS = r"""
WITH rules(rule_host, rule_path, decision) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), ruled AS (
    SELECT page_id, host, path,
           arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
           arg_max(decision, length(rule_host || rule_path)) AS decision,
           regexp_matches(host, '(^|[.-])(casino|pills|porn|spam|viagra|warez)([.-]|$)') AS listed
    FROM parsed
    LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    GROUP BY page_id, host, path
)
SELECT page_id, host, path, rule,
       coalesce(decision, if(listed, 'block', 'allow')) AS verdict, listed AS site_listed
FROM ruled
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, item_id, text FROM benchmark)
), wanted AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([words[i : i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM texts
    WHERE doc_id IS NULL AND len(words) > 0
), offered AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM wanted)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list(DISTINCT item_id::VARCHAR) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
          FROM offered JOIN wanted USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""
