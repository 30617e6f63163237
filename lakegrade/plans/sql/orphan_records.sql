-- uses: silver_records
WITH tidied AS (
    SELECT *, lower(regexp_replace(customer_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS tidy_id
    FROM silver_records
),
known AS (SELECT * FROM tidied WHERE domain = 'customer')
SELECT domain, row_id, _silver_entity AS source_entity, record_id, customer_id,
    CASE WHEN customer_id IS NULL THEN 'no_id'
        WHEN tidy_id IN (SELECT tidy_id FROM known WHERE known._silver_entity = child._silver_entity) THEN 'untidy_id'
        WHEN tidy_id IN (SELECT tidy_id FROM known) THEN 'other_entity' ELSE 'unknown_id' END AS cause
FROM tidied child ANTI JOIN known USING (_silver_entity, customer_id)
WHERE domain <> 'customer'
