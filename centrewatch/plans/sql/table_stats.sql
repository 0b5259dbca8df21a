SELECT CAST(count(*) AS BIGINT) AS total_records, (SELECT CAST(count(*) AS BIGINT) FROM batch_metadata) AS total_batches,
       min(date) AS min_date, max(date) AS max_date,
       CAST(count(DISTINCT state) AS BIGINT) AS unique_states, CAST(count(DISTINCT operator_id) AS BIGINT) AS unique_operators
FROM operations
