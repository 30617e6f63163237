SELECT domain, column_name, value, count(*) AS nb_rows,
    row_number() OVER (PARTITION BY domain, column_name ORDER BY count(*) DESC, value) AS position
FROM (
    SELECT 'customer' AS domain, * FROM bronze_customer UNPIVOT (value FOR column_name IN (segment, kyc_status))
    UNION ALL BY NAME
    SELECT 'claims' AS domain, * FROM bronze_claims UNPIVOT (value FOR column_name IN (product_type, status))
    UNION ALL BY NAME
    SELECT 'policies' AS domain, * FROM bronze_policies UNPIVOT (value FOR column_name IN (product_type, status))
)
GROUP BY domain, column_name, value
