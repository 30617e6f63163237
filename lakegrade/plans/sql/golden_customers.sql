-- uses: customer_master_id
WITH tidied AS (
    SELECT * REPLACE (regexp_replace(address, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS address)
    FROM silver_customer
),
ranked AS (
    SELECT c.*, master_id, row_number() OVER (ORDER BY _ingested_at NULLS FIRST, row_id) AS recency,
        first_name <> '' AND last_name <> '' AS has_name, count(*) OVER (PARTITION BY email) > 10 AS is_filler,
        address NOT IN ('', 'None', 'nan') AND city <> '' AS has_address
    FROM tidied c JOIN customer_master_id USING (row_id)
)
SELECT master_id, count(*) AS nb_records,
    arg_max(first_name, recency) FILTER (has_name) AS first_name,
    arg_max(last_name, recency) FILTER (has_name) AS last_name,
    arg_max(date_of_birth, recency) FILTER (dob_is_valid AND date_of_birth > DATE '1900-01-01') AS date_of_birth,
    arg_max(email, recency) FILTER (email_is_valid AND NOT is_filler) AS email,
    arg_max(address, recency) FILTER (has_address) AS address,
    arg_max_null(postal_code, recency) FILTER (has_address) AS postal_code,
    arg_max(city, recency) FILTER (has_address) AS city,
    arg_max_null(country, recency) FILTER (has_address) AS country,
    min(customer_since) AS customer_since
FROM ranked GROUP BY master_id
