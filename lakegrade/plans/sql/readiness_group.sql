-- uses: readiness_report
WITH means AS (
    SELECT run_id, coalesce(nb_scores, 0) AS nb_scores, round(coalesce(weighted, plain) * 1e6)::BIGINT AS millionths
    FROM (SELECT run_id, avg(CASE status WHEN 'PASS' THEN 100 WHEN 'WARN' THEN 50 ELSE 0 END) AS plain
        FROM quality_log GROUP BY run_id)
    LEFT JOIN (SELECT run_id, count(*) AS nb_scores, avg(ai_readiness_score) AS weighted
        FROM readiness_report GROUP BY run_id) USING (run_id)
)
SELECT run_id, nb_scores,
    ((millionths + 50000) // 100000 - (millionths % 200000 = 50000)::INT)::DOUBLE / 10 AS group_score,
    if(nb_scores > 0, 'weighted', 'simple') AS method
FROM means
