SELECT id, state, date, pincode, risk_score, risk_level, is_ghost_pattern, issues FROM {{_issues}}
