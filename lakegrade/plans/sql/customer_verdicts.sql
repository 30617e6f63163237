-- Whether each customer row fails each standard rule that judges rows.
-- uses: silver_customer
SELECT _silver_entity AS entity, row_id, customer_id AS record_id, check_name, coalesce(fails, false) AS fails
FROM (
    SELECT _silver_entity, row_id, customer_id,
        customer_id IS NULL AS customer_completeness_id,
        email IS NULL AS customer_completeness_email,
        count(*) OVER (PARTITION BY _silver_entity, customer_id) > 1 AS customer_uniqueness_id,
        NOT contains(email, '@') AS customer_email_format,
        date_of_birth NOT BETWEEN DATE '1900-01-01' AND DATE '2024-02-01' AS customer_dob_range,
        kyc_status = 'EXPIRED' AS customer_kyc_expired,
        c.country IS DISTINCT FROM coalesce(e.country, '') AS customer_country_coherence
    FROM silver_customer c LEFT JOIN entities e ON e.entity = c._silver_entity
) UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(* EXCLUDE (_silver_entity, row_id, customer_id))))
