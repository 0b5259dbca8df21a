SELECT file_id, batch_id, outcome, message, records_inserted FROM {{_ingest_outcomes}}
