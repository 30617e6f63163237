-- uses: latest_run, failure_episodes
WITH weights (check_category, weight) AS (
    VALUES ('Completeness', 30), ('Uniqueness', 20), ('Freshness', 12.5), ('BusinessLogic', 12.5), ('Range', 12.5),
        ('Referential', 12.5)
),
dimensions AS (
    SELECT entity, domain, check_category,
        weight::DOUBLE / sum(weight) OVER (PARTITION BY entity, domain) / count(*) AS worth_of_a_point
    FROM latest_run JOIN weights USING (check_category) GROUP BY entity, domain, check_category, weight
),
gains AS (
    SELECT entity, domain, check_name, check_category,
        sum(if(status = 'WARN', 50, 100) * coalesce(worth_of_a_point, 0)) AS readiness_gain
    FROM latest_run LEFT JOIN dimensions USING (entity, domain, check_category) WHERE status <> 'PASS' GROUP BY ALL
)
SELECT gains.*, started_at AS failing_since, coalesce(nb_runs, 0) AS nb_failed_runs
FROM gains LEFT JOIN (FROM failure_episodes WHERE resolved_at IS NULL) USING (entity, domain, check_name)
