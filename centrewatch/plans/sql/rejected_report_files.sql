SELECT file_id, batch_id, outcome, message, lines FROM {{_ingest_outcomes}} WHERE outcome IN ('invalid', 'refused')
