-- uses: indexed_chunks
WITH tokens AS (SELECT id, unnest(regexp_extract_all(lower(text), '\pL+')) AS token FROM indexed_chunks),
components AS (
    SELECT id, axis, sum(value)::FLOAT AS total, count(*) AS n
    FROM (
        SELECT id, unnest(vector) AS value, generate_subscripts(vector, 1) AS axis
        FROM tokens JOIN token_vectors USING (token)
    )
    GROUP BY ALL
),
sums AS (SELECT id, max(n) AS n, list(total ORDER BY axis) AS embedding FROM components GROUP BY ALL)
SELECT c.*, embedding FROM indexed_chunks c LEFT JOIN sums USING (id)
