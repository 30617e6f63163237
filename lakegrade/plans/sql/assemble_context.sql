-- uses: search_chunks
SELECT question_id,
    coalesce(string_agg('[Source: ' || h.source || ' | Pertinence: ' || score || E']\n' || text, E'\n\n---\n\n'
        ORDER BY hit_rank), '') AS context,
    list_sort(list_distinct(list(h.source))) AS sources, count(hit_rank)::INT AS n_chunks
FROM questions LEFT JOIN search_chunks h USING (question_id) LEFT JOIN indexed_chunks ON id = chunk_id
GROUP BY question_id
