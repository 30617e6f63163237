-- uses: embed_questions, index_knowledge_base
WITH pairs AS (
    SELECT question_id, id, source, chunk_index,
        list_cosine_similarity(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) AS cosine
    FROM embed_questions q, index_knowledge_base c
    WHERE list_dot_product(q.embedding, q.embedding) > 0 AND list_dot_product(c.embedding, c.embedding) > 0
)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY round(cosine, 9) DESC, id)::INT AS hit_rank,
    id AS chunk_id, source, chunk_index, round_even(cosine, 3) + 0 AS score
FROM pairs QUALIFY hit_rank <= 4
