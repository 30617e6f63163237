SELECT question_id,
    count(*) FILTER (list_name = 'sql')::INT AS sql_hits,
    count(*) FILTER (list_name = 'rag')::INT AS rag_hits,
    count(*) FILTER (list_name = 'hybrid')::INT AS hybrid_hits,
    CASE WHEN hybrid_hits > 0 OR (sql_hits > 0 AND rag_hits > 0) THEN 'hybrid'
        WHEN sql_hits > 0 THEN 'sql' ELSE 'rag' END AS strategy,
    CASE WHEN strategy = 'hybrid' THEN 0.9 WHEN sql_hits + rag_hits = 0 THEN 0.3
        ELSE least(0.5 + 0.15 * (sql_hits + rag_hits), 1) END::DOUBLE AS confidence
FROM questions LEFT JOIN router_keywords ON contains(lower(coalesce(question, '')), keyword)
GROUP BY question_id
