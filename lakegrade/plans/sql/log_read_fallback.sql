-- uses: latest_run
SELECT situation, entity, status, served_from, count(*) AS nb_checks, sum(rows_failed)::BIGINT AS total_rows_failed,
    max(executed_at) AS last_run_at
FROM (
    SELECT 'online' AS situation, 'warehouse' AS served_from, * FROM logged
    UNION ALL SELECT 'offline', 'report', * FROM latest_run
)
GROUP BY ALL
