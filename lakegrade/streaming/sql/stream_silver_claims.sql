-- uses: silver_claims
SELECT * FROM silver_claims
