-- uses: silver_claims, silver_file_claims
SELECT _silver_entity AS entity, count(*) AS nb_rows, count(*) FILTER (amount_is_valid) AS valid_amounts,
    sum(claim_amount_eur::DECIMAL(24, 2))::DOUBLE AS total_claims_eur, _silver_processed_at AS processed_at
FROM (
    SELECT * FROM silver_claims ANTI JOIN silver_file_claims USING (_silver_entity)
    UNION ALL BY NAME
    SELECT * REPLACE (TIMESTAMP '2024-02-02' AS _silver_processed_at) FROM silver_file_claims
)
GROUP BY _silver_entity, _silver_processed_at
