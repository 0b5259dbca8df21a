-- Ledger rows that don't agree with the stored facts, before and after.
WITH stored AS (SELECT upload_batch_id AS batch_id, count(*) AS n FROM operations GROUP BY ALL),
judged AS (
  SELECT coalesce(l.batch_id, s.batch_id) AS batch_id, l.batch_id IS NULL AS added, l.status AS old_status, l.record_count AS old_count,
         l.error_message, s.n IS NOT NULL AS has_facts, CASE WHEN s.n IS NULL THEN l.status ELSE 'completed' END AS new_status,
         coalesce(s.n, 0) AS new_count
  FROM batch_metadata l FULL JOIN stored s ON l.batch_id = s.batch_id
)
SELECT batch_id, old_status, old_count, new_status, new_count FROM judged
WHERE added OR old_status IS DISTINCT FROM new_status OR old_count IS DISTINCT FROM new_count OR (has_facts AND error_message IS NOT NULL)
