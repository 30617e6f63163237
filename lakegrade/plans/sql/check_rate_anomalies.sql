-- uses: logged
WITH results AS (
    SELECT entity, domain, check_name, run_id, executed_at, failed_pct FROM logged WHERE failed_pct BETWEEN 0 AND 100
    QUALIFY row_number() OVER (
        PARTITION BY entity, domain, check_name, run_id ORDER BY executed_at DESC, failed_pct DESC) = 1
),
histories AS (
    SELECT *, list_sort(list(failed_pct) OVER (runs ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)) AS history
    FROM results WINDOW runs AS (PARTITION BY entity, domain, check_name ORDER BY executed_at, run_id)
)
SELECT * EXCLUDE (history), history[(len(history) + 1) // 2] AS baseline_pct, len(history)::INT AS nb_history
FROM histories
WHERE failed_pct > 2 * baseline_pct
    AND failed_pct::VARCHAR::DECIMAL(27, 24) > baseline_pct::VARCHAR::DECIMAL(27, 24) + 0.1
