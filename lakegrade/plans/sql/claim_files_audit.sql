-- uses: claim_file_records
SELECT path, len(records) AS n_records,
    len(list_filter(records, lambda record: len(record) < len(header))) AS n_short,
    len(list_filter(records, lambda record: len(record) > len(header))) AS n_long,
    list_sort(list_filter(expected, lambda name: NOT list_contains(header, name))) AS missing_columns,
    list_sort(list_distinct(list_filter(header, lambda name: NOT list_contains(expected, name)))) AS unknown_columns,
    n_records > 0 AND n_short + n_long + len(missing_columns) + len(unknown_columns) = 0 AS is_clean
FROM (
    SELECT *, ['claim_id', 'customer_id', 'entity', 'product_type', 'claim_type', 'incident_date', 'declaration_date',
        'claim_amount', 'claim_amount_eur', 'currency', 'status', 'description', '_ingested_at'] AS expected
    FROM claim_file_records
)
