-- The records of the claim files, cleansed like bronze claims. Here row_id is the number within the file.
-- uses: claim_files_scan
WITH bronze_claims AS (SELECT * RENAME (record_no AS row_id) FROM claim_files_scan)
SELECT * FROM (
-- insert: silver_claims
)
