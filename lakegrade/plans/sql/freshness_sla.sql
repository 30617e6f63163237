-- uses: silver_records
SELECT e.entity, d.domain, count(row_id) AS rows_total, max(_ingested_at) AS newest_at,
    (epoch_us(TIMESTAMP '2024-02-01') - epoch_us(newest_at)) / 3600000000 AS age_hours,
    CASE WHEN newest_at IS NULL THEN 'missing' WHEN age_hours < 24 THEN 'realtime'
        WHEN age_hours < 168 THEN 'tactical' ELSE 'stale' END AS tier
FROM (SELECT entity FROM entities UNION SELECT _silver_entity FROM silver_records) e
CROSS JOIN (VALUES ('customer'), ('claims'), ('policies')) d (domain)
LEFT JOIN silver_records s ON s._silver_entity = e.entity AND s.domain = d.domain
GROUP BY e.entity, d.domain
