"""DuckDB reference queries that the tests use to verify the output of some jobs. They are not designed to scale."""

SHARD_ASSIGNMENT_SQL = """
WITH RECURSIVE jumps(doc_id, state, shard) AS (
    SELECT doc_id, (doc_id::HUGEINT + (1::HUGEINT << 64)) % (1::HUGEINT << 64), 0::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, next, floor((shard + 1) * (2147483648::DOUBLE / ((next >> 33) + 1)::DOUBLE))::BIGINT
    FROM (SELECT *, (state * 2862933555777941757 + 1) % (1::HUGEINT << 64) AS next FROM jumps WHERE shard < 17)
), placed AS (
    SELECT doc_id, max(shard) FILTER (shard < 16) AS shard, max(shard) FILTER (shard < 17) AS grown_shard
    FROM jumps GROUP BY doc_id
), crc_steps AS (
    SELECT byte, list_reduce(range(8), lambda crc, bit: xor(crc >> 1, 3988292384 * (crc & 1)), byte) AS step
    FROM range(256) AS bytes(byte)
), contents AS (
    SELECT doc_id, (SELECT list(step ORDER BY byte) FROM crc_steps) AS steps,
           [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(encode(coalesce(text, ''))), '..')] AS bytes
    FROM documents
)
SELECT doc_id,
       len(bytes) + 1 AS size,
       4294967295 - list_reduce(bytes, lambda crc, byte: xor(crc >> 8, steps[(xor(crc, byte) & 255) + 1]), 4294967295)
           AS text_crc32,
       'key' AS law,
       shard::INT AS shard,
       row_number() OVER (PARTITION BY shard ORDER BY md5(doc_id::VARCHAR)) - 1 AS slot,
       grown_shard::INT AS grown_shard
FROM contents JOIN placed USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [concat_ws(' ', words[i], words[i + 1], words[i + 2]) FOR i IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT DISTINCT md5(coalesce(text, '')) AS id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT id, unnest([
        concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
        FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT id, count(*) AS n_shingles FROM shingles GROUP BY id
), common AS (
    SELECT one.id AS a, other.id AS b, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes AS one ON one.id = a JOIN sizes AS other ON other.id = b
    WHERE 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
), reached(id, other) AS (
    SELECT id, id FROM texts
    UNION
    SELECT id, b FROM reached JOIN links ON a = other
), grouped AS (
    SELECT id, min(other) AS page FROM reached GROUP BY id
), split AS (
    SELECT doc_id, source, page, string_split(text, chr(10)) AS parts
    FROM documents JOIN grouped ON grouped.id = md5(coalesce(text, ''))
), lines AS (
    SELECT doc_id, source, page, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), counted AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare,
           count(DISTINCT page) OVER (PARTITION BY source, bare) AS pages
    FROM lines
), hosts AS (
    SELECT source, count(DISTINCT page) AS total FROM split GROUP BY source
), judged AS (
    SELECT doc_id, line, place, bare <> '' AND pages >= 3 AND pages / total > 0.01 AS boilerplate
    FROM counted JOIN hosts ON counted.source IS NOT DISTINCT FROM hosts.source
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT boilerplate), '') AS text,
           count(*) FILTER (boilerplate) AS dropped
    FROM judged GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(dropped, 0) AS lines_dropped FROM documents LEFT JOIN cleaned USING (doc_id)
"""
