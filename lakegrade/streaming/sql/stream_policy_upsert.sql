-- uses: silver_policies
SELECT _silver_entity AS source_entity, policy_id, row_id, customer_id, status, annual_premium_eur, _ingested_at,
    count(*) OVER versions AS n_versions
FROM silver_policies WHERE policy_id IS NOT NULL
WINDOW versions AS (PARTITION BY _silver_entity, policy_id)
QUALIFY row_number() OVER (versions ORDER BY _ingested_at DESC NULLS LAST, row_id DESC) = 1
