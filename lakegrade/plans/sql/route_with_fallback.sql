-- uses: keyword_classify
SELECT question_id,
    CASE WHEN reply LIKE '%hybrid%' THEN 'hybrid' WHEN reply LIKE '%sql%' THEN 'sql'
        WHEN reply LIKE '%rag%' THEN 'rag' ELSE strategy END AS strategy,
    if(reply IS NULL, confidence, 0.85) AS confidence, if(reply IS NULL, 'keywords', 'llm') AS method
FROM (
    SELECT *, CASE WHEN confidence < 0.5 THEN lower(router_reply) END AS reply
    FROM keyword_classify JOIN questions USING (question_id)
)
