-- uses: customer_verdicts
WITH counts AS (
    SELECT entity, check_name, count(*) AS rows_total,
        count(*) FILTER (fails) // if(check_name = 'customer_uniqueness_id', 2, 1) AS rows_failed
    FROM customer_verdicts GROUP BY entity, check_name
    UNION ALL
    SELECT _silver_entity, 'customer_freshness', count(*),
        coalesce(max(_ingested_at) <= TIMESTAMP '2024-02-01' - INTERVAL 192 HOUR, false)::BIGINT
    FROM silver_customer GROUP BY ALL
)
SELECT c.*,
    ((2000000 * rows_failed + rows_total) // (2 * rows_total)
        - (2000000 * rows_failed % (4 * rows_total) = rows_total)::INT)::DOUBLE / 10000 AS failed_pct,
    CASE WHEN rows_failed / rows_total > coalesce(fail_threshold, 0.05) THEN 'FAIL'
        WHEN rows_failed / rows_total > coalesce(warn_threshold, 0) THEN 'WARN' ELSE 'PASS' END AS status
FROM counts c JOIN quality_rules USING (check_name)
