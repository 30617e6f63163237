-- Each claim file as its header and its data records, all as lists of cells.
WITH lines AS (
    SELECT path, list_filter(
        [regexp_replace(line, '\r?\n$', '') FOR line IN regexp_extract_all(
            regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])*(?:\n|$)')],
        lambda line: line <> '') AS lines
    FROM claim_files
),
parsed AS (
    SELECT path, [
        [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1)]
        FOR line IN lines] AS records
    FROM lines
)
SELECT path, coalesce(records[1], []) AS header, records[2:] AS records FROM parsed
