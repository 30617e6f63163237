-- uses: silver_records
SELECT _silver_entity AS entity, domain, count(*) AS rows_total, count(*) - count(c.customer_id) AS rows_failed,
    count(*) - count(s.customer_id) AS null_keys,
    CASE WHEN rows_failed / rows_total > 0.01 THEN 'FAIL' WHEN rows_failed > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM silver_records s
LEFT JOIN (SELECT DISTINCT source_entity, customer_id FROM bronze_customer) c
    ON c.source_entity = s._silver_entity AND c.customer_id = s.customer_id
WHERE domain <> 'customer' GROUP BY _silver_entity, domain
