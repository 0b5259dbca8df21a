SELECT * FROM anomaly_cache a WHERE NOT EXISTS (SELECT 1 FROM operations o WHERE o.id = a.operation_id)
