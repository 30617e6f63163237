WITH parsed AS (
    SELECT *,
        nullif(nullif(regexp_replace(
            COLUMNS(['entity', 'product_type', 'claim_type', 'status']),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 'None'), 'nan') AS 'clean_\0',
        TRY_CAST(regexp_extract(COLUMNS(['incident_date', 'declaration_date']),
            '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS 'typed_\0',
        TRY_CAST(regexp_extract(_ingested_at,
            '^ *(?:0000.*|(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)) *$', 1) AS TIMESTAMP) AS ingested,
        regexp_extract(COLUMNS(['claim_amount', 'claim_amount_eur']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS 'digits_\0'
    FROM bronze_claims
),
numbers AS (
    SELECT *, nullif(nullif(TRY_CAST(COLUMNS('^digits_(.*)') AS DOUBLE), 'inf'), '-inf') AS 'typed_\1',
        TRY_CAST(digits_claim_amount_eur AS DECIMAL(35, 20)) * 100 AS cents,
        if(abs(cents) % 2 = 0.5, trunc(cents), round(cents))::DOUBLE / 100 AS rounded_eur
    FROM parsed
)
SELECT COLUMNS('^(row_id|path)$'), claim_id, customer_id, clean_entity AS entity,
    upper(clean_product_type) AS product_type, clean_claim_type AS claim_type,
    typed_incident_date AS incident_date, typed_declaration_date AS declaration_date,
    typed_claim_amount AS claim_amount, coalesce(rounded_eur, typed_claim_amount_eur) AS claim_amount_eur,
    currency, upper(clean_status) AS status, description, ingested AS _ingested_at,
    coalesce(typed_claim_amount > 0, false) AS amount_is_valid,
    coalesce(typed_declaration_date >= typed_incident_date, false) AS dates_are_coherent,
    coalesce(upper(clean_status) IN ('OPEN', 'IN_REVIEW', 'CLOSED', 'REJECTED', 'PAID'), false) AS status_is_valid,
    source_entity AS _silver_entity, 'claims' AS _silver_domain, TIMESTAMP '2024-02-01' AS _silver_processed_at
FROM numbers
