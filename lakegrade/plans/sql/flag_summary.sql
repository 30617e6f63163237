-- uses: silver_customer, silver_claims, silver_policies
SELECT _silver_entity AS entity, _silver_domain AS domain, flag, count(*) AS rows_total,
    count(*) FILTER (is_set = (flag = '_is_duplicate')) AS rows_bad
FROM (
    FROM silver_customer UNPIVOT (is_set FOR flag IN (email_is_valid, dob_is_valid, _is_duplicate))
    UNION ALL BY NAME
    FROM silver_claims UNPIVOT (is_set FOR flag IN (amount_is_valid, dates_are_coherent, status_is_valid))
    UNION ALL BY NAME
    FROM silver_policies UNPIVOT (is_set FOR flag IN (premium_is_valid, dates_are_coherent, product_is_valid))
)
GROUP BY ALL
