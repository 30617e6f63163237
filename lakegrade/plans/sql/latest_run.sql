-- uses: logged
SELECT * FROM logged WHERE run_id = (SELECT run_id FROM logged ORDER BY executed_at DESC, run_id DESC LIMIT 1)
