-- uses: logged
SELECT entity, domain, check_level, check_category, status, count(*) AS nb_checks,
    sum(rows_failed)::BIGINT AS total_rows_failed, avg(failed_pct) AS avg_failed_pct, max(executed_at) AS last_run_at
FROM logged GROUP BY ALL
