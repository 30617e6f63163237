-- uses: silver_policies
SELECT * REPLACE (
    nullif(nullif(policy_id, 'None'), 'nan') AS policy_id,
    nullif(nullif(customer_id, 'None'), 'nan') AS customer_id,
    nullif(nullif(currency, 'None'), 'nan') AS currency,
    nullif(nullif(_silver_entity, 'None'), 'nan') AS _silver_entity,
    start_date::VARCHAR AS start_date,
    end_date::VARCHAR AS end_date,
    strftime(_ingested_at, '%Y-%m-%d %H:%M:%S.%f') AS _ingested_at,
    strftime(_silver_processed_at, '%Y-%m-%d %H:%M:%S.%f') AS _silver_processed_at,
    premium_is_valid::INT AS premium_is_valid,
    dates_are_coherent::INT AS dates_are_coherent,
    product_is_valid::INT AS product_is_valid)
FROM silver_policies
