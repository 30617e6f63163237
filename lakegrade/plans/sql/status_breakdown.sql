SELECT run_id, entity, grouping(entity) = 1 AS is_total, count(*) AS total_checks,
    count(*) FILTER (status = 'PASS') AS nb_pass,
    count(*) FILTER (status = 'WARN') AS nb_warn,
    count(*) FILTER (status = 'FAIL') AS nb_fail,
    ((2000 * nb_pass + count(*)) // (2 * count(*))
        - (2000 * nb_pass % (4 * count(*)) = count(*))::INT)::DOUBLE / 10 AS pass_pct,
    ((2000 * nb_warn + count(*)) // (2 * count(*))
        - (2000 * nb_warn % (4 * count(*)) = count(*))::INT)::DOUBLE / 10 AS warn_pct,
    ((2000 * nb_fail + count(*)) // (2 * count(*))
        - (2000 * nb_fail % (4 * count(*)) = count(*))::INT)::DOUBLE / 10 AS fail_pct
FROM quality_log GROUP BY GROUPING SETS ((run_id, entity), (run_id))
