-- uses: claim_files_audit, silver_file_claims
SELECT path, split_part(path, '/', 1) AS source_entity,
    if(epoch_us(delivered_at) < epoch_us(TIMESTAMP '2024-01-25'), 1, 2) AS load_no, count(row_id) AS nb_rows,
    count(*) FILTER (NOT (amount_is_valid AND dates_are_coherent AND status_is_valid)) AS nb_flagged,
    n_long AS nb_rejected, sum(claim_amount_eur::DECIMAL(24, 2))::DOUBLE AS total_claims_eur
FROM claim_files JOIN claim_files_audit USING (path) LEFT JOIN silver_file_claims USING (path)
GROUP BY ALL
