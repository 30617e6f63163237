-- uses: customer_master_id, silver_claims, silver_policies
WITH owners AS (
    SELECT source_entity AS _silver_entity, customer_id, arg_min(master_id, row_id) AS master_id
    FROM customer_master_id GROUP BY source_entity, customer_id
),
held AS (
    SELECT master_id, count(*) AS policies, count(*) FILTER (status = 'ACTIVE') AS active,
        sum(annual_premium_eur::DECIMAL(24, 2)) FILTER (status = 'ACTIVE') AS premium
    FROM silver_policies JOIN owners USING (_silver_entity, customer_id) GROUP BY master_id
),
claimed AS (
    SELECT master_id, count(*) AS claims, sum(claim_amount_eur::DECIMAL(24, 2)) AS amount,
        max(incident_date) AS last_incident_date
    FROM silver_claims JOIN owners USING (_silver_entity, customer_id) GROUP BY master_id
)
SELECT master_id, group_size AS nb_records, nb_entities, coalesce(policies, 0) AS nb_policies,
    coalesce(active, 0) AS active_policies, coalesce(premium, 0)::DOUBLE AS active_premium_eur,
    coalesce(claims, 0) AS nb_claims, coalesce(amount, 0)::DOUBLE AS total_claims_eur, last_incident_date
FROM customer_master_id LEFT JOIN held USING (master_id) LEFT JOIN claimed USING (master_id)
WHERE row_id = master_id
