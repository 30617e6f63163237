-- uses: silver_customer
SELECT row_id, _silver_entity AS source_entity, customer_id,
    min(row_id) OVER (PARTITION BY _silver_entity, entity, first_name, last_name, date_of_birth) AS first_row_id,
    _is_duplicate
FROM silver_customer
