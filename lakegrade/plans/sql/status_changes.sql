-- uses: check_results
SELECT *,
    CASE sign(list_position(['PASS', 'WARN', 'FAIL'], status)
        - list_position(['PASS', 'WARN', 'FAIL'], previous_status))
        WHEN 1 THEN 'worse' WHEN -1 THEN 'better' ELSE 'unknown' END AS direction
FROM (
    SELECT *, lag(run_id) OVER runs AS previous_run_id, lag(status) OVER runs AS previous_status
    FROM check_results WINDOW runs AS (PARTITION BY entity, domain, check_name ORDER BY executed_at, run_id)
)
WHERE status <> previous_status
