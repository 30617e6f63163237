WITH parsed AS (
    SELECT *,
        nullif(nullif(regexp_replace(
            COLUMNS(['entity', 'product_type', 'status', 'payment_frequency']),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 'None'), 'nan') AS 'clean_\0',
        TRY_CAST(regexp_extract(COLUMNS(['start_date', 'end_date']),
            '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS 'typed_\0',
        TRY_CAST(regexp_extract(_ingested_at,
            '^ *(?:0000.*|(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)) *$', 1) AS TIMESTAMP) AS ingested,
        regexp_extract(COLUMNS(['annual_premium', 'annual_premium_eur']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS 'digits_\0'
    FROM bronze_policies
),
numbers AS (
    SELECT *, nullif(nullif(TRY_CAST(COLUMNS('^digits_(.*)') AS DOUBLE), 'inf'), '-inf') AS 'typed_\1',
        TRY_CAST(digits_annual_premium_eur AS DECIMAL(35, 20)) * 100 AS cents,
        if(abs(cents) % 2 = 0.5, trunc(cents), round(cents))::DOUBLE / 100 AS rounded_eur
    FROM parsed
)
SELECT row_id, policy_id, customer_id, clean_entity AS entity, upper(clean_product_type) AS product_type,
    typed_start_date AS start_date, typed_end_date AS end_date, typed_annual_premium AS annual_premium,
    coalesce(rounded_eur, typed_annual_premium_eur) AS annual_premium_eur, currency, upper(clean_status) AS status,
    upper(clean_payment_frequency) AS payment_frequency, ingested AS _ingested_at,
    coalesce(typed_annual_premium > 0, false) AS premium_is_valid,
    coalesce(typed_end_date > typed_start_date, false) AS dates_are_coherent,
    coalesce(upper(clean_product_type) IN ('AUTO', 'HOME', 'HEALTH', 'LIFE', 'TRAVEL', 'LIABILITY'), false)
        AS product_is_valid,
    (typed_end_date - typed_start_date)::BIGINT AS policy_duration_days,
    source_entity AS _silver_entity, 'policies' AS _silver_domain, TIMESTAMP '2024-02-01' AS _silver_processed_at
FROM numbers
