-- uses: silver_records, quality_customer, quality_claims, quality_policies
WITH delivered AS (SELECT _silver_entity AS entity, domain, count(*) AS rows_total FROM silver_records GROUP BY ALL),
graded AS (
    SELECT 'customer' AS domain, * FROM quality_customer
    UNION ALL SELECT 'claims', * FROM quality_claims
    UNION ALL SELECT 'policies', * FROM quality_policies
)
SELECT 'RUN00001' AS run_id, TIMESTAMP '2024-02-01' AS executed_at, d.entity, d.domain, r.check_level, r.check_name,
    coalesce(r.category, 'Unknown') AS check_category,
    if(g.status IS NULL, 'ERREUR: no check is named ' || r.check_name, coalesce(r.description, '')) AS description,
    d.rows_total, coalesce(g.rows_failed, -1) AS rows_failed, coalesce(g.failed_pct, -1) AS failed_pct,
    coalesce(g.status, 'ERROR') AS status
FROM delivered d
JOIN quality_rules r ON r.domain = d.domain AND r.check_level IN ('group_mandatory', 'domain_specific')
LEFT JOIN graded g ON g.entity = d.entity AND g.domain = d.domain AND g.check_name = r.check_name
