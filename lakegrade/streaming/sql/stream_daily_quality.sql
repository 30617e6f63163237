-- uses: silver_claims
SELECT _silver_entity AS entity, _ingested_at::DATE AS ingest_day, count(*) AS rows_total,
    count(*) - count(claim_id) AS null_ids, count(*) FILTER (NOT amount_is_valid) AS bad_amounts,
    count(*) FILTER (NOT dates_are_coherent) AS bad_dates, count(*) FILTER (NOT status_is_valid) AS bad_statuses
FROM silver_claims GROUP BY ALL
