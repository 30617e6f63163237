SELECT run_id, entity, domain,
    count(*) FILTER (status = 'PASS') AS nb_pass,
    count(*) FILTER (status = 'WARN') AS nb_warn,
    count(*) FILTER (status = 'FAIL') AS nb_fail,
    count(*) FILTER (status = 'ERROR') AS nb_error
FROM quality_log GROUP BY ALL
