SELECT l.risk_level, CAST(count(s.id) AS BIGINT) AS rows
FROM (VALUES ('Low'), ('Medium'), ('High')) l(risk_level)
LEFT JOIN {{score_operations}} s ON s.risk_level = l.risk_level
GROUP BY l.risk_level
