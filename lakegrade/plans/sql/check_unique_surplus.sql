-- uses: silver_records
SELECT entity, domain, sum(copies)::BIGINT AS rows_total, count(*) FILTER (copies > 1) AS repeated_keys,
    sum(copies - 1)::BIGINT AS rows_failed, max(copies) AS largest_group,
    CASE WHEN rows_failed / rows_total > 0.001 THEN 'FAIL' WHEN rows_failed > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM (SELECT _silver_entity AS entity, domain, record_id, count(*) AS copies FROM silver_records GROUP BY ALL)
GROUP BY entity, domain
