-- uses: check_results
SELECT entity, domain, check_name, first(run_id ORDER BY executed_at, run_id) AS first_run_id,
    min(executed_at) AS started_at, max(executed_at) AS last_failed_at, count(*) AS nb_runs,
    last(next_at ORDER BY executed_at, run_id) AS resolved_at
FROM (
    SELECT *, count(*) FILTER (status <> 'FAIL') OVER runs AS episode, lead(executed_at) OVER runs AS next_at
    FROM check_results WHERE status IN ('PASS', 'WARN', 'FAIL')
    WINDOW runs AS (PARTITION BY entity, domain, check_name ORDER BY executed_at, run_id)
)
WHERE status = 'FAIL' GROUP BY entity, domain, check_name, episode
