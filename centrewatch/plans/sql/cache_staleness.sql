SELECT s.id, a.risk_score AS cached_score, s.risk_score AS fresh_score, s.risk_score - a.risk_score AS score_change,
       a.risk_level AS cached_level, s.risk_level AS fresh_level, a.risk_level IS DISTINCT FROM s.risk_level AS level_changed
FROM {{score_operations}} s JOIN anomaly_cache a ON a.operation_id = s.id
