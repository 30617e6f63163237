-- uses: claims_verdicts
WITH counts AS (
    SELECT entity, check_name, count(*) AS rows_total,
        count(*) FILTER (fails) // if(check_name = 'claims_uniqueness_id', 2, 1) AS rows_failed
    FROM claims_verdicts GROUP BY entity, check_name
)
SELECT c.*,
    ((2000000 * rows_failed + rows_total) // (2 * rows_total)
        - (2000000 * rows_failed % (4 * rows_total) = rows_total)::INT)::DOUBLE / 10000 AS failed_pct,
    CASE WHEN rows_failed / rows_total > coalesce(fail_threshold, 0.05) THEN 'FAIL'
        WHEN rows_failed / rows_total > coalesce(warn_threshold, 0) THEN 'WARN' ELSE 'PASS' END AS status
FROM counts c JOIN quality_rules USING (check_name)
