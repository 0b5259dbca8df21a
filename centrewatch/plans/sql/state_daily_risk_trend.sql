SELECT state, date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE risk_level = 'Low') AS BIGINT) AS low_rows,
       CAST(count(*) FILTER (WHERE risk_level = 'Medium') AS BIGINT) AS medium_rows,
       CAST(count(*) FILTER (WHERE risk_level = 'High') AS BIGINT) AS high_rows,
       avg(risk_score) AS avg_score, CAST(count(*) FILTER (WHERE is_ghost_pattern) AS BIGINT) AS ghost_rows
FROM {{score_operations}} GROUP BY state, date
