SELECT l.entity, l.check_name, l.status AS logged_status,
    CASE WHEN r.check_name IS NULL THEN 'RETIRED'
        WHEN coalesce(rows_total, -1) < 0 OR coalesce(rows_failed, -1) < 0 THEN 'ERROR'
        WHEN if(rows_total = 0, 0, rows_failed / rows_total) > coalesce(fail_threshold, 0.05) THEN 'FAIL'
        WHEN if(rows_total = 0, 0, rows_failed / rows_total) > coalesce(warn_threshold, 0) THEN 'WARN'
        ELSE 'PASS' END AS new_status,
    count(*) AS nb_checks
FROM quality_log l LEFT JOIN quality_rules r ON r.check_name = l.check_name GROUP BY ALL
