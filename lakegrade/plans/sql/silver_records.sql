-- What the silver rows of all three domains have in common.
-- uses: silver_customer, silver_claims, silver_policies
SELECT 'customer' AS domain, _silver_entity, row_id, entity, customer_id AS record_id, customer_id, currency,
    annual_premium_local AS amount, annual_premium_eur AS delivered_eur, _ingested_at,
    NOT (email_is_valid AND dob_is_valid) OR _is_duplicate AS flagged
FROM silver_customer
UNION ALL
SELECT 'claims', _silver_entity, row_id, entity, claim_id, customer_id, currency,
    claim_amount, claim_amount_eur, _ingested_at, NOT (amount_is_valid AND dates_are_coherent AND status_is_valid)
FROM silver_claims
UNION ALL
SELECT 'policies', _silver_entity, row_id, entity, policy_id, customer_id, currency,
    annual_premium, annual_premium_eur, _ingested_at, NOT (premium_is_valid AND dates_are_coherent AND product_is_valid)
FROM silver_policies
