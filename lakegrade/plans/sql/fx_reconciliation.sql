-- uses: fx_convert
SELECT entity, domain, currency, count(*) AS rows_total, count(gap) AS rows_compared,
    count(*) FILTER (abs(gap) > 0.01) AS rows_mismatched,
    coalesce(sum(gap) FILTER (abs(gap) > 0.01), 0)::DOUBLE AS net_gap_eur
FROM (
    SELECT _silver_entity AS entity, domain, s.currency,
        delivered_eur::DECIMAL(24, 2) - amount_eur::DECIMAL(24, 2) AS gap
    FROM silver_records s JOIN fx_convert USING (domain, row_id)
)
GROUP BY ALL
