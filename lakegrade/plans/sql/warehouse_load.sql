-- uses: silver_records, quality_summary, score_by_entity, score_by_domain
SELECT layer, domain AS relation, _silver_entity AS entity, count(*) AS nb_rows
FROM silver_records, (VALUES ('bronze'), ('silver')) layers (layer) GROUP BY ALL
UNION ALL SELECT 'gold', 'data_quality_log', NULL, count(*) FROM quality_log
UNION ALL SELECT 'gold', 'v_customer_all', NULL, count(*) FROM bronze_customer
UNION ALL SELECT 'gold', 'v_claims_all', NULL, count(*) FROM bronze_claims
UNION ALL SELECT 'gold', 'v_policies_all', NULL, count(*) FROM bronze_policies
UNION ALL SELECT 'gold', 'v_quality_summary', NULL, count(*) FROM quality_summary
UNION ALL SELECT 'gold', 'v_quality_score_by_entity', NULL, count(*) FROM score_by_entity
UNION ALL SELECT 'gold', 'v_quality_score_by_domain', NULL, count(*) FROM score_by_domain
