SELECT 'operations' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM operations
UNION ALL SELECT 'batch_metadata', CAST(count(*) AS BIGINT) FROM batch_metadata
UNION ALL SELECT 'audit_log', CAST(count(*) AS BIGINT) FROM audit_log
UNION ALL SELECT 'anomaly_cache', CAST(count(*) AS BIGINT) FROM anomaly_cache
