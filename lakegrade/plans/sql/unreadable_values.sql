-- uses: silver_customer, silver_claims, silver_policies
WITH delivered AS (
    SELECT 'customer' AS domain, * FROM bronze_customer
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_entity))))
    UNION ALL
    SELECT 'claims' AS domain, * FROM bronze_claims
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_entity))))
    UNION ALL
    SELECT 'policies' AS domain, * FROM bronze_policies
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_entity))))
),
kept AS (
    SELECT 'customer' AS domain, * FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM silver_customer)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'claims' AS domain, * FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM silver_claims)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'policies' AS domain, * FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM silver_policies)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT source_entity AS entity, domain, column_name,
    regexp_replace(regexp_replace(value, '\pL+', 'a', 'g'), '[0-9]', '9', 'g') AS shape,
    count(*) AS nb_values, min(value) AS example
FROM delivered ANTI JOIN kept USING (domain, row_id, column_name)
GROUP BY ALL
