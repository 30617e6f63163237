-- uses: logged
SELECT run_id, max(executed_at) AS run_at, count(*) AS total_checks,
    count(*) FILTER (status = 'PASS') AS nb_pass,
    count(*) FILTER (status = 'WARN') AS nb_warn,
    count(*) FILTER (status = 'FAIL') AS nb_fail,
    ((2000 * nb_pass + count(*)) // (2 * count(*))
        - (2000 * nb_pass % (4 * count(*)) = count(*))::INT)::DOUBLE / 10 AS pass_rate,
    ((2000 * nb_pass + 1000 * nb_warn + count(*)) // (2 * count(*))
        - ((2000 * nb_pass + 1000 * nb_warn) % (4 * count(*)) = count(*))::INT)::DOUBLE / 10 AS readiness_simple,
    CASE WHEN nb_fail > 0 THEN 'FAIL' WHEN nb_warn > 0 THEN 'WARN' ELSE 'PASS' END AS global_status
FROM logged GROUP BY run_id
