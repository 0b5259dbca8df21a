SELECT pincode, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT operator_id) AS BIGINT) AS operators,
       CAST(sum(total_activity) AS BIGINT) AS total_activity,
       CAST(count(*) FILTER (WHERE risk_level = 'Low') AS BIGINT) AS low_rows,
       CAST(count(*) FILTER (WHERE risk_level = 'Medium') AS BIGINT) AS medium_rows,
       CAST(count(*) FILTER (WHERE risk_level = 'High') AS BIGINT) AS high_rows,
       max(risk_score) AS max_score
FROM {{score_operations}} GROUP BY pincode
