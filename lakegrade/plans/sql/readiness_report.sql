WITH weights (check_category, weight) AS (
    VALUES ('Completeness', 30), ('Uniqueness', 20), ('Freshness', 12.5), ('BusinessLogic', 12.5), ('Range', 12.5),
        ('Referential', 12.5)
),
dimensions AS (
    SELECT run_id, entity, domain, check_category, weight::DOUBLE AS weight,
        avg(CASE status WHEN 'PASS' THEN 100 WHEN 'WARN' THEN 50 ELSE 0 END) AS score
    FROM quality_log JOIN weights USING (check_category) GROUP BY ALL
)
SELECT run_id, entity, domain, count(*) AS nb_dimensions, sum(weight * score) / sum(weight) AS ai_readiness_score,
    CASE WHEN round(ai_readiness_score, 6) >= 90 THEN 'AI-Ready'
        WHEN round(ai_readiness_score, 6) >= 75 THEN 'Mostly Ready'
        WHEN round(ai_readiness_score, 6) >= 60 THEN 'Needs Work' ELSE 'Not Ready' END AS band
FROM dimensions GROUP BY run_id, entity, domain
