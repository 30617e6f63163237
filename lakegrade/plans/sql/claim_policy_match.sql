-- uses: silver_claims, silver_policies
WITH candidates AS (
    SELECT c.row_id, c._silver_entity AS source_entity, c.claim_id, p.row_id AS policy_row, p.policy_id, p.end_date,
        c.customer_id IS NULL OR c.product_type IS NULL OR c.incident_date IS NULL AS unverifiable,
        c.incident_date BETWEEN p.start_date AND p.end_date AS covers
    FROM silver_claims c LEFT JOIN silver_policies p USING (_silver_entity, customer_id, product_type)
)
SELECT row_id, source_entity, claim_id,
    CASE WHEN unverifiable THEN 'unverifiable' WHEN count(policy_row) = 0 THEN 'no_policy'
        WHEN bool_or(covers) THEN 'covered' ELSE 'outside_term' END AS outcome,
    count(*) FILTER (covers) AS n_covering,
    first(policy_row ORDER BY end_date DESC, policy_row) FILTER (covers) AS policy_row_id,
    first(policy_id ORDER BY end_date DESC, policy_row) FILTER (covers) AS policy_id
FROM candidates GROUP BY row_id, source_entity, claim_id, unverifiable
