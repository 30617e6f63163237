-- uses: customer_verdicts, claims_verdicts, policies_verdicts
SELECT domain, row_id, entity AS source_entity, record_id, list(check_name ORDER BY check_name) AS failed_checks
FROM (
    SELECT 'customer' AS domain, * FROM customer_verdicts
    UNION ALL SELECT 'claims', * FROM claims_verdicts
    UNION ALL SELECT 'policies', * FROM policies_verdicts
)
WHERE fails GROUP BY ALL
