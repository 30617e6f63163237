-- uses: group_dashboard
SELECT entity, total_customers, total_claims, total_policies, quality_score_pct, global_status
FROM group_dashboard ORDER BY entity
