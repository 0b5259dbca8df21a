WITH s AS (SELECT upload_batch_id AS batch_id, count(*) AS stored FROM operations GROUP BY 1)
SELECT coalesce(b.batch_id, s.batch_id) AS batch_id, b.status, b.record_count AS recorded,
       CAST(coalesce(s.stored, 0) AS BIGINT) AS stored,
       CASE WHEN b.batch_id IS NULL THEN 'no_ledger'
            WHEN b.status = 'failed' AND coalesce(s.stored, 0) > 0 THEN 'failed_with_rows'
            WHEN b.record_count IS DISTINCT FROM coalesce(s.stored, 0) THEN 'mismatch'
            ELSE 'ok' END AS verdict
FROM batch_metadata b FULL OUTER JOIN s ON b.batch_id = s.batch_id
