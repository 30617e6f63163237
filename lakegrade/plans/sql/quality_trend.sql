-- uses: logged
WITH scores AS (
    SELECT entity, run_id, max(max(executed_at)) OVER (PARTITION BY run_id) AS run_at, count(*) AS total_checks,
        count(*) FILTER (status = 'PASS') AS nb_pass,
        ((20000 * nb_pass + count(*)) // (2 * count(*)))::DOUBLE / 100 AS score_pct
    FROM logged GROUP BY entity, run_id
)
SELECT *, lag(run_id) OVER runs AS previous_run_id, round(score_pct - lag(score_pct) OVER runs, 2) AS score_change
FROM scores WINDOW runs AS (PARTITION BY entity ORDER BY run_at, run_id)
