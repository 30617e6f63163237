-- uses: latest_run
WITH targeted AS (
    SELECT question_id, CASE WHEN NOT regexp_matches(
            lower(question), 'rate|taux|pourcentage|%|ratio|global|total|combien|comparer|compare')
        THEN lower(question) END AS text
    FROM questions
),
filters AS (
    SELECT question_id,
        (SELECT first(entity ORDER BY list_order, entity) FROM entities WHERE contains(text, entity)) AS entity_filter,
        CASE WHEN text LIKE '%fail%' THEN 'FAIL' WHEN text LIKE '%warn%' THEN 'WARN' END AS status_filter,
        CASE WHEN text LIKE '%customer%' THEN 'customer' WHEN text LIKE '%claims%' THEN 'claims'
            WHEN text LIKE '%policies%' OR text LIKE '%underwriting%' THEN 'policies' END AS domain_filter
    FROM targeted
)
SELECT question_id, entity_filter, status_filter, domain_filter, count(run_id) AS n_matches,
    coalesce(list(concat_ws('/', entity, domain, check_name, status)
        ORDER BY executed_at, entity, domain, check_name, status) FILTER (run_id IS NOT NULL), [])[:15] AS preview
FROM filters
LEFT JOIN latest_run ON entity = coalesce(entity_filter, entity) AND status = coalesce(status_filter, status)
    AND domain = coalesce(domain_filter, domain)
GROUP BY ALL
