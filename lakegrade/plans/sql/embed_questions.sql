WITH tokens AS (SELECT question_id, unnest(regexp_extract_all(lower(question), '\pL+')) AS token FROM questions),
components AS (
    SELECT question_id, axis, sum(value)::FLOAT AS total, count(*) AS n
    FROM (
        SELECT question_id, unnest(vector) AS value, generate_subscripts(vector, 1) AS axis
        FROM tokens JOIN token_vectors USING (token)
    )
    GROUP BY ALL
),
sums AS (SELECT question_id, max(n) AS n, list(total ORDER BY axis) AS embedding FROM components GROUP BY ALL)
SELECT question_id, coalesce(n, 0)::INT AS n_tokens, embedding FROM questions LEFT JOIN sums USING (question_id)
