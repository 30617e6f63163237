-- uses: logged
SELECT entity, domain, check_name, run_id, executed_at, status, failed_pct,
    max(executed_at) FILTER (status = 'PASS') OVER results AS last_pass_at
FROM logged
WINDOW results AS (PARTITION BY entity, domain, check_name)
QUALIFY row_number() OVER (results ORDER BY executed_at DESC, run_id DESC, status DESC, failed_pct DESC NULLS LAST) = 1
