SELECT operator_id, CAST(count(DISTINCT date) AS BIGINT) AS high_days, CAST(count(*) AS BIGINT) AS high_rows,
       min(date) AS first_date, max(date) AS last_date, max(risk_score) AS max_score
FROM {{score_operations}} WHERE risk_score > 70 GROUP BY operator_id HAVING count(DISTINCT date) >= 3
