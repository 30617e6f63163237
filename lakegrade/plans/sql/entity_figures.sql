-- The figures of the three KPI tables that the dashboard shows.
-- uses: customer_kpis, claims_kpis, policies_kpis
SELECT entity, total_customers, email_quality_pct, kyc_verified_pct, c.total_premium_eur AS customer_premium_eur,
    total_claims, total_claims_eur, avg_claim_eur, date_quality_pct AS claims_date_quality_pct,
    total_policies, status_active AS active_policies, p.total_premium_eur AS policies_premium_eur, premium_quality_pct
FROM customer_kpis c FULL JOIN claims_kpis USING (entity) FULL JOIN policies_kpis p USING (entity)
