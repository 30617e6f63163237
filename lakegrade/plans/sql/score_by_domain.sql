SELECT entity, domain, count(*) AS total_checks,
    count(*) FILTER (status = 'PASS') AS nb_pass,
    count(*) FILTER (status = 'WARN') AS nb_warn,
    count(*) FILTER (status = 'FAIL') AS nb_fail,
    ((20000 * nb_pass + count(*)) // (2 * count(*)))::DOUBLE / 100 AS score_pct
FROM quality_log GROUP BY entity, domain
