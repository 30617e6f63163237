-- uses: silver_claims, silver_file_claims
SELECT _silver_entity AS source_entity, claim_id, customer_id, status, claim_amount_eur, _ingested_at,
    coalesce(path, 'bronze') AS origin
FROM (FROM silver_claims UNION ALL BY NAME FROM silver_file_claims)
WHERE claim_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY _silver_entity, claim_id ORDER BY _ingested_at DESC NULLS LAST, path DESC NULLS LAST, row_id DESC) = 1
