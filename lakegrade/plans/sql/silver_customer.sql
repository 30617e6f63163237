WITH parsed AS (
    SELECT *,
        nullif(nullif(regexp_replace(
            COLUMNS(['first_name', 'last_name', 'email', 'city', 'country', 'kyc_status', 'segment']),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 'None'), 'nan') AS 'clean_\0',
        TRY_CAST(regexp_extract(COLUMNS(['date_of_birth', 'customer_since']),
            '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS 'typed_\0',
        TRY_CAST(regexp_extract(_ingested_at,
            '^ *(?:0000.*|(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)) *$', 1) AS TIMESTAMP) AS ingested,
        regexp_extract(COLUMNS(['nb_active_contracts', 'annual_premium_local', 'annual_premium_eur']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS 'digits_\0'
    FROM bronze_customer
),
numbers AS (
    SELECT *, nullif(nullif(TRY_CAST(COLUMNS('^digits_(.*)') AS DOUBLE), 'inf'), '-inf') AS 'typed_\1',
        TRY_CAST(digits_annual_premium_eur AS DECIMAL(35, 20)) * 100 AS cents,
        if(abs(cents) % 2 = 0.5, trunc(cents), round(cents))::DOUBLE / 100 AS rounded_eur
    FROM parsed
)
SELECT row_id, customer_id, entity, clean_first_name AS first_name, clean_last_name AS last_name,
    typed_date_of_birth AS date_of_birth, lower(clean_email) AS email, phone, address, clean_city AS city,
    clean_country AS country, postal_code, typed_customer_since AS customer_since,
    upper(clean_kyc_status) AS kyc_status, upper(clean_segment) AS segment,
    coalesce(TRY_CAST(trunc(TRY_CAST(digits_nb_active_contracts AS DECIMAL(38, 19))) AS BIGINT), 0)
        AS nb_active_contracts,
    typed_annual_premium_local AS annual_premium_local,
    coalesce(rounded_eur, typed_annual_premium_eur) AS annual_premium_eur, currency, ingested AS _ingested_at,
    coalesce(regexp_matches(clean_email, '@[^@]*\.[^@]*$'), false) AS email_is_valid,
    coalesce(typed_date_of_birth BETWEEN DATE '1900-01-01' AND DATE '2024-02-01', false) AS dob_is_valid,
    row_id > min(row_id) OVER (
        PARTITION BY source_entity, entity, clean_first_name, clean_last_name, typed_date_of_birth) AS _is_duplicate,
    source_entity AS _silver_entity, 'customer' AS _silver_domain, TIMESTAMP '2024-02-01' AS _silver_processed_at
FROM numbers
