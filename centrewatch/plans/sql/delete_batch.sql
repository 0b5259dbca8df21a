WITH b AS (SELECT batch_id FROM batch_metadata ORDER BY upload_timestamp DESC NULLS LAST, batch_id DESC LIMIT 1)
SELECT b.batch_id, (SELECT CAST(count(*) AS BIGINT) FROM operations o WHERE o.upload_batch_id = b.batch_id) AS deleted_records
FROM b
