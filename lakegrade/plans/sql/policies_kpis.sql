-- uses: silver_policies
SELECT entity, count(*) AS total_policies,
    count(*) FILTER (premium_is_valid) AS valid_premiums,
    count(*) FILTER (dates_are_coherent) AS coherent_dates,
    count(*) FILTER (product_is_valid) AS valid_products,
    count(*) FILTER (status = 'ACTIVE') AS status_active,
    count(*) FILTER (status = 'EXPIRED') AS status_expired,
    count(*) FILTER (status = 'CANCELLED') AS status_cancelled,
    count(*) FILTER (status = 'SUSPENDED') AS status_suspended,
    count(*) FILTER (product_type = 'AUTO') AS product_auto,
    count(*) FILTER (product_type = 'HOME') AS product_home,
    count(*) FILTER (product_type = 'HEALTH') AS product_health,
    count(*) FILTER (product_type = 'LIFE') AS product_life,
    count(*) FILTER (product_type = 'TRAVEL') AS product_travel,
    sum(annual_premium_eur::DECIMAL(24, 2))::DOUBLE AS total_premium_eur,
    (sign(sum(annual_premium_eur::DECIMAL(24, 2))) * ((abs(sum(annual_premium_eur::DECIMAL(24, 2))) * 200)::HUGEINT
        + count(annual_premium_eur)) // (2 * count(annual_premium_eur)))::DOUBLE / 100 AS avg_premium_eur,
    ((20000 * valid_premiums + count(*)) // (2 * count(*)))::DOUBLE / 100 AS premium_quality_pct
FROM silver_policies GROUP BY entity
