SELECT batch_id, upload_timestamp, record_count, file_name, status FROM batch_metadata
ORDER BY upload_timestamp DESC NULLS LAST, batch_id
