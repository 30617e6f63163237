-- uses: silver_claims, silver_policies
SELECT 'policies' AS domain, row_id, start_date AS base_date,
    CASE WHEN year(start_date) < 9999 THEN (start_date + INTERVAL 1 YEAR)::DATE END AS term_date
FROM silver_policies
UNION ALL
SELECT 'claims', row_id, incident_date,
    CASE WHEN incident_date IS NOT NULL THEN least(incident_date + 30, DATE '2024-02-01') END
FROM silver_claims
