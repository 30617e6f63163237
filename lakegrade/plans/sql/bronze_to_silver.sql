-- uses: silver_records
SELECT _silver_entity AS entity, domain, grouping(domain) = 1 AS is_total,
    count(*) AS nb_rows, count(*) FILTER (flagged) AS nb_flagged
FROM silver_records GROUP BY GROUPING SETS ((_silver_entity, domain), ())
