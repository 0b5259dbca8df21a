SELECT * FROM batch_metadata ORDER BY upload_timestamp DESC NULLS LAST, batch_id DESC LIMIT 1
