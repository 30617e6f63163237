-- uses: logged, quality_run
SELECT run_id, count(*) AS nb_rows, count(*) FILTER (status = 'FAIL') AS nb_fail,
    min(executed_at) AS first_at, max(executed_at) AS last_at
FROM (FROM logged WHERE run_id NOT IN (SELECT run_id FROM quality_run) UNION ALL BY NAME FROM quality_run)
GROUP BY run_id
