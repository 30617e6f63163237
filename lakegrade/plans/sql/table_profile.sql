-- uses: silver_records
SELECT domain, count(row_id) AS nb_rows, count(DISTINCT entity) AS nb_entities, count(DISTINCT record_id) AS nb_ids,
    count(DISTINCT customer_id) AS nb_customers, avg(delivered_eur) AS mean_amount_eur
FROM (VALUES ('customer'), ('claims'), ('policies')) domains (domain) LEFT JOIN silver_records USING (domain)
GROUP BY domain
