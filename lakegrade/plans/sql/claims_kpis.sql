-- uses: silver_claims
SELECT entity, count(*) AS total_claims,
    count(*) FILTER (amount_is_valid) AS valid_amounts,
    count(*) FILTER (dates_are_coherent) AS coherent_dates,
    count(*) FILTER (status_is_valid) AS valid_statuses,
    count(*) FILTER (status = 'OPEN') AS status_open,
    count(*) FILTER (status = 'CLOSED') AS status_closed,
    count(*) FILTER (status = 'PAID') AS status_paid,
    count(*) FILTER (status = 'REJECTED') AS status_rejected,
    count(*) FILTER (status = 'IN_REVIEW') AS status_in_review,
    sum(claim_amount_eur::DECIMAL(24, 2))::DOUBLE AS total_claims_eur,
    (sign(sum(claim_amount_eur::DECIMAL(24, 2))) * ((abs(sum(claim_amount_eur::DECIMAL(24, 2))) * 200)::HUGEINT
        + count(claim_amount_eur)) // (2 * count(claim_amount_eur)))::DOUBLE / 100 AS avg_claim_eur,
    max(claim_amount_eur) AS max_claim_eur,
    ((20000 * coherent_dates + count(*)) // (2 * count(*)))::DOUBLE / 100 AS date_quality_pct
FROM silver_claims GROUP BY entity
