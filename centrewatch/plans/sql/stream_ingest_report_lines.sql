SELECT c.*, o.batch_id AS upload_batch_id
FROM {{ingest_clean_lines}} c JOIN {{_ingest_outcomes}} o ON o.file_id = c.file_id
WHERE o.outcome = 'completed'
