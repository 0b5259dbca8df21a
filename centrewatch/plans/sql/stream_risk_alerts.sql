SELECT id, operator_id, state, pincode, date, risk_score, risk_level, issues FROM {{_issues}} WHERE risk_score > 70
