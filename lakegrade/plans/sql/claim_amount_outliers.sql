-- uses: silver_claims
WITH claims AS (
    SELECT row_id, _silver_entity AS source_entity, product_type, upper(claim_type) AS claim_type, claim_amount_eur
    FROM silver_claims WHERE claim_amount_eur > 0
),
quartiles AS (
    SELECT product_type, claim_type, list_sort(list(claim_amount_eur::DECIMAL(24, 2))) AS amounts,
        amounts[(count(*) + 3) // 4] AS q1, amounts[(3 * count(*) + 3) // 4] AS q3
    FROM claims GROUP BY product_type, claim_type HAVING count(*) >= 8
)
SELECT c.*, (q3 + 3 * (q3 - q1))::DOUBLE AS ceiling_eur, claim_amount_eur > 500000 AS above_fixed_limit
FROM claims c
JOIN quartiles q
    ON q.product_type IS NOT DISTINCT FROM c.product_type AND q.claim_type IS NOT DISTINCT FROM c.claim_type
WHERE claim_amount_eur::DECIMAL(24, 2) > q3 + 3 * (q3 - q1)
