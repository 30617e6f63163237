-- uses: route_with_fallback
SELECT date_trunc('hour', make_timestamp(epoch_us(asked_at))) AS hour_start, strategy, method,
    count(*) AS nb_questions, avg(confidence) AS avg_confidence
FROM route_with_fallback JOIN questions USING (question_id) GROUP BY ALL
