-- uses: freshness_sla, column_completeness, readiness_report
WITH mandatory AS (
    SELECT entity, domain, min(completeness_pct) AS mandatory_completeness_pct FROM column_completeness
    WHERE domain || '.' || column_name
        IN ('customer.customer_id', 'customer.email', 'claims.claim_id', 'policies.policy_id')
    GROUP BY ALL
),
newest AS (
    SELECT entity, domain, run_id,
        count(*) FILTER (status = 'FAIL') OVER (PARTITION BY entity, domain, run_id) AS nb_fail
    FROM quality_log QUALIFY row_number() OVER (PARTITION BY entity, domain ORDER BY executed_at DESC, run_id DESC) = 1
)
SELECT entity, domain, rows_total, newest_at, tier, mandatory_completeness_pct, run_id, nb_fail, ai_readiness_score,
    band, tier IN ('realtime', 'tactical') AND mandatory_completeness_pct > 95 AS meets_sla
FROM freshness_sla
LEFT JOIN mandatory USING (entity, domain)
LEFT JOIN newest USING (entity, domain)
LEFT JOIN readiness_report USING (entity, domain, run_id)
