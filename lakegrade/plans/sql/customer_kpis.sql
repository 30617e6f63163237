-- uses: silver_customer
SELECT entity, count(*) AS total_customers,
    count(*) FILTER (email_is_valid) AS valid_emails,
    count(*) FILTER (NOT email_is_valid) AS invalid_emails,
    count(*) FILTER (dob_is_valid) AS valid_dob,
    count(*) FILTER (_is_duplicate) AS duplicates,
    count(*) FILTER (kyc_status = 'VERIFIED') AS kyc_verified,
    count(*) FILTER (kyc_status = 'EXPIRED') AS kyc_expired,
    count(*) FILTER (kyc_status = 'PENDING') AS kyc_pending,
    count(*) FILTER (segment = 'INDIVIDUAL') AS seg_individual,
    count(*) FILTER (segment = 'PROFESSIONAL') AS seg_professional,
    count(*) FILTER (segment = 'CORPORATE') AS seg_corporate,
    (sign(sum(nb_active_contracts::DECIMAL(24, 2))) * ((abs(sum(nb_active_contracts::DECIMAL(24, 2))) * 200)::HUGEINT
        + count(nb_active_contracts)) // (2 * count(nb_active_contracts)))::DOUBLE / 100 AS avg_contracts,
    sum(annual_premium_eur::DECIMAL(24, 2))::DOUBLE AS total_premium_eur,
    (sign(sum(annual_premium_eur::DECIMAL(24, 2))) * ((abs(sum(annual_premium_eur::DECIMAL(24, 2))) * 200)::HUGEINT
        + count(annual_premium_eur)) // (2 * count(annual_premium_eur)))::DOUBLE / 100 AS avg_premium_eur,
    ((20000 * valid_emails + count(*)) // (2 * count(*)))::DOUBLE / 100 AS email_quality_pct,
    ((20000 * kyc_verified + count(*)) // (2 * count(*)))::DOUBLE / 100 AS kyc_verified_pct
FROM silver_customer GROUP BY entity
