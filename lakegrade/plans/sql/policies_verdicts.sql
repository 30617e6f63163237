-- Whether each policy row fails each standard rule.
-- uses: silver_policies
SELECT _silver_entity AS entity, row_id, policy_id AS record_id, check_name, coalesce(fails, false) AS fails
FROM (
    SELECT _silver_entity, row_id, policy_id,
        policy_id IS NULL AS policies_completeness_id,
        count(policy_id) OVER (PARTITION BY _silver_entity, policy_id) > 1 AS policies_uniqueness_id,
        annual_premium <= 0 AS policies_premium_positive,
        end_date <= start_date AS policies_date_coherence,
        product_type IS NULL OR product_type NOT IN ('AUTO', 'HOME', 'HEALTH', 'LIFE', 'TRAVEL', 'LIABILITY')
            AS policies_product_type_valid,
        customer_id IS NULL AS policies_active_customer
    FROM silver_policies
) UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS('^policies_')))
