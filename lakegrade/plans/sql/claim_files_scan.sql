-- uses: claim_file_records
WITH numbered AS (
    SELECT path, header, unnest(records) AS record, generate_subscripts(records, 1)::BIGINT AS record_no
    FROM claim_file_records
),
fitting AS (
    SELECT *, [
        CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan')
            THEN cell END
        FOR cell IN record] AS cells
    FROM numbered WHERE len(record) <= len(header)
)
SELECT path, record_no, split_part(path, '/', 1) AS source_entity,
    cells[list_position(header, 'claim_id')] AS claim_id,
    cells[list_position(header, 'customer_id')] AS customer_id,
    cells[list_position(header, 'entity')] AS entity,
    cells[list_position(header, 'product_type')] AS product_type,
    cells[list_position(header, 'claim_type')] AS claim_type,
    cells[list_position(header, 'incident_date')] AS incident_date,
    cells[list_position(header, 'declaration_date')] AS declaration_date,
    cells[list_position(header, 'claim_amount')] AS claim_amount,
    cells[list_position(header, 'claim_amount_eur')] AS claim_amount_eur,
    cells[list_position(header, 'currency')] AS currency,
    cells[list_position(header, 'status')] AS status,
    cells[list_position(header, 'description')] AS description,
    cells[list_position(header, '_ingested_at')] AS _ingested_at
FROM fitting
