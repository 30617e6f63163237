-- uses: entity_figures, latest_run
WITH scores AS (
    SELECT entity,
        count(*) FILTER (status = 'PASS') AS nb_pass,
        count(*) FILTER (status = 'WARN') AS nb_warn,
        count(*) FILTER (status = 'FAIL') AS nb_fail,
        ((20000 * nb_pass + count(*)) // (2 * count(*)))::DOUBLE / 100 AS quality_score_pct,
        CASE WHEN nb_fail > 0 THEN 'FAIL' WHEN nb_warn > 0 THEN 'WARN' ELSE 'PASS' END AS global_status
    FROM latest_run GROUP BY entity
)
SELECT s.entity, f.* EXCLUDE (entity), s.* EXCLUDE (entity) FROM scores s LEFT JOIN entity_figures f USING (entity)
