SELECT entity, count(*) AS total_checks,
    count(*) FILTER (status = 'PASS') AS nb_pass,
    count(*) FILTER (status = 'WARN') AS nb_warn,
    count(*) FILTER (status = 'FAIL') AS nb_fail,
    ((20000 * nb_pass + count(*)) // (2 * count(*)))::DOUBLE / 100 AS score_pct,
    CASE WHEN nb_fail > 0 THEN 'FAIL' WHEN nb_warn > 0 THEN 'WARN' ELSE 'PASS' END AS global_status
FROM quality_log GROUP BY entity
