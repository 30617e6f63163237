WITH RECURSIVE pieces AS (
    SELECT source, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT source, string_split(text, E'\n\n') AS parts FROM kb_documents WHERE suffix(source, '.md'))
),
paragraphs AS MATERIALIZED (
    SELECT source, paragraph, row_number() OVER (PARTITION BY source ORDER BY place) AS n
    FROM (SELECT *, regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS paragraph FROM pieces)
    WHERE paragraph <> ''
),
packing (source, n, pack, filled) AS (
    SELECT source, n, n, length(paragraph) FROM paragraphs WHERE n = 1
    UNION ALL
    SELECT p.source, p.n, if(filled + 2 + length(paragraph) <= 600, pack, p.n),
        if(filled + 2 + length(paragraph) <= 600, filled + 2, 0) + length(paragraph)
    FROM packing JOIN paragraphs p ON p.source = packing.source AND p.n = packing.n + 1
),
packs AS (
    SELECT source, pack, string_agg(paragraph, E'\n\n' ORDER BY n) AS packed
    FROM packing JOIN paragraphs USING (source, n) GROUP BY source, pack
),
chunks AS (
    SELECT source, (row_number() OVER (PARTITION BY source ORDER BY pack, skipped) - 1)::INT AS chunk_index,
        count(*) OVER (PARTITION BY source)::INT AS total_chunks, substring(packed, skipped + 1, 600) AS text
    FROM (SELECT *, unnest(if(length(packed) <= 600, [0], range(0, length(packed), 500))) AS skipped FROM packs)
)
SELECT printf('%s__chunk_%03d', left(source, -3), chunk_index) AS id, * FROM chunks
