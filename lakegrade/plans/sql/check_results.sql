-- Each check's last attempt in each run.
-- uses: logged
SELECT entity, domain, check_name, run_id, executed_at, status FROM logged
QUALIFY row_number() OVER (PARTITION BY entity, domain, check_name, run_id ORDER BY executed_at DESC, status DESC) = 1
