SELECT state, avg(deviation_score) AS avg_deviation
FROM {{score_operations}}
GROUP BY state ORDER BY avg_deviation DESC, state LIMIT 8
