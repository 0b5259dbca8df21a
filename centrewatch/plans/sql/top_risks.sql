SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, date, state, id) AS INTEGER) AS rank,
       id, operator_id, state, pincode, risk_score, deviation_score, ratio_score, issues
FROM {{_issues}}
WHERE (SELECT max(risk_score) FROM {{score_operations}}) > 70
ORDER BY risk_score DESC, date, state, id
LIMIT 10
