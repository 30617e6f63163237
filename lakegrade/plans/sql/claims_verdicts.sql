-- Whether each claim row fails each standard rule.
-- uses: silver_claims
SELECT _silver_entity AS entity, row_id, claim_id AS record_id, check_name, coalesce(fails, false) AS fails
FROM (
    SELECT _silver_entity, row_id, claim_id,
        claim_id IS NULL AS claims_completeness_id,
        count(claim_id) OVER (PARTITION BY _silver_entity, claim_id) > 1 AS claims_uniqueness_id,
        declaration_date < incident_date AS claims_date_coherence,
        claim_amount <= 0 AS claims_amount_positive,
        claim_amount_eur > 500000 AS claims_amount_extreme,
        status IS NULL OR status NOT IN ('OPEN', 'IN_REVIEW', 'CLOSED', 'REJECTED', 'PAID') AS claims_status_valid
    FROM silver_claims
) UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS('^claims_')))
