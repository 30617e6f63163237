-- uses: silver_customer
WITH RECURSIVE identifiers AS (
    SELECT row_id, ['id', _silver_entity, customer_id] AS value FROM silver_customer WHERE customer_id IS NOT NULL
    UNION ALL SELECT row_id, ['email', email] FROM silver_customer WHERE email_is_valid
    UNION ALL SELECT row_id, ['phone', regexp_replace(phone, '[^0-9]', '', 'g')] FROM silver_customer
        WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
    UNION ALL SELECT row_id, ['name', lower(first_name), lower(last_name), date_of_birth::VARCHAR] FROM silver_customer
        WHERE first_name <> '' AND last_name <> '' AND dob_is_valid
),
telling AS (SELECT * FROM identifiers QUALIFY count(*) OVER (PARTITION BY value) <= 10),
links AS (SELECT DISTINCT a.row_id AS here, b.row_id AS there FROM telling a JOIN telling b USING (value)),
reached (origin, row_id) AS (
    SELECT row_id, row_id FROM silver_customer
    UNION SELECT origin, there FROM reached JOIN links ON here = row_id WHERE there > origin
),
masters AS (SELECT row_id, min(origin) AS master_id FROM reached GROUP BY row_id)
SELECT row_id, _silver_entity AS source_entity, customer_id, master_id,
    count(*) OVER (PARTITION BY master_id) AS group_size,
    count(DISTINCT _silver_entity) OVER (PARTITION BY master_id) AS nb_entities
FROM silver_customer JOIN masters USING (row_id)
