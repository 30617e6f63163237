-- uses: silver_records
SELECT * EXCLUDE (cents),
    CASE WHEN abs(cents) % 2 = 0.5 THEN trunc(cents) ELSE round(cents) END::DOUBLE / 100 AS amount_eur
FROM (
    SELECT domain, row_id, currency, amount, coalesce(r.rate, 1) AS rate, r.rate IS NOT NULL AS rate_known,
        amount::VARCHAR::DECIMAL(24, 12) * coalesce(r.rate, 1)::VARCHAR::DECIMAL(11, 6) * 100 AS cents
    FROM silver_records LEFT JOIN fx_rates r USING (currency)
)
