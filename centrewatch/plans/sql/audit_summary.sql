WITH s AS {{score_operations}}
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE risk_score > 70) AS BIGINT) AS high_risk_rows,
       CAST(count(*) FILTER (WHERE risk_score > 30 AND risk_score <= 70) AS BIGINT) AS medium_risk_rows,
       CAST(count(*) FILTER (WHERE is_ghost_pattern) AS BIGINT) AS ghost_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM {{detect_spikes}}) AS spike_rows
FROM s
