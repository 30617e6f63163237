-- uses: silver_customer, silver_claims, silver_policies
WITH in_bronze AS (
    FROM (SELECT source_entity AS owner, 'customer' AS domain, count(*) AS n, count(COLUMNS(*))
        FROM bronze_customer GROUP BY 1)
    UNPIVOT (delivered FOR column_name IN (COLUMNS(* EXCLUDE (owner, domain, n))))
    UNION ALL
    FROM (SELECT source_entity AS owner, 'claims' AS domain, count(*) AS n, count(COLUMNS(*))
        FROM bronze_claims GROUP BY 1)
    UNPIVOT (delivered FOR column_name IN (COLUMNS(* EXCLUDE (owner, domain, n))))
    UNION ALL
    FROM (SELECT source_entity AS owner, 'policies' AS domain, count(*) AS n, count(COLUMNS(*))
        FROM bronze_policies GROUP BY 1)
    UNPIVOT (delivered FOR column_name IN (COLUMNS(* EXCLUDE (owner, domain, n))))
),
in_silver AS (
    FROM (SELECT _silver_entity AS owner, 'customer' AS domain, count(*) AS n, count(COLUMNS(*))
        FROM silver_customer GROUP BY 1)
    UNPIVOT (kept FOR column_name IN (COLUMNS(* EXCLUDE (owner, domain, n))))
    UNION ALL
    FROM (SELECT _silver_entity AS owner, 'claims' AS domain, count(*) AS n, count(COLUMNS(*))
        FROM silver_claims GROUP BY 1)
    UNPIVOT (kept FOR column_name IN (COLUMNS(* EXCLUDE (owner, domain, n))))
    UNION ALL
    FROM (SELECT _silver_entity AS owner, 'policies' AS domain, count(*) AS n, count(COLUMNS(*))
        FROM silver_policies GROUP BY 1)
    UNPIVOT (kept FOR column_name IN (COLUMNS(* EXCLUDE (owner, domain, n))))
)
SELECT owner AS entity, domain, column_name, n AS rows_total, n - delivered AS null_in_bronze,
    if(column_name = 'nb_active_contracts', 0, delivered - kept) AS lost_in_cleansing,
    100 * kept / n AS completeness_pct, 100 * kept > 95 * n AS meets_target
FROM in_bronze JOIN in_silver USING (owner, domain, column_name, n) WHERE column_name <> 'row_id'
