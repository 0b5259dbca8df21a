SELECT operator_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT date) AS BIGINT) AS active_days,
       CAST(count(DISTINCT state) AS BIGINT) AS states, avg(risk_score) AS avg_score, max(risk_score) AS max_score,
       CAST(count(*) FILTER (WHERE risk_score > 70) AS BIGINT) AS high_rows,
       CAST(count(*) FILTER (WHERE is_ghost_pattern) AS BIGINT) AS ghost_rows,
       count(*) FILTER (WHERE risk_score > 70) / count(*) AS share_high
FROM {{score_operations}} GROUP BY operator_id
