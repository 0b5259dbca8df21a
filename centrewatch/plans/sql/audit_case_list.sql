-- Facts at high risk and surges against a 14-row window, with the reasons of their risk.
SELECT s.id, s.operator_id, s.state, s.pincode, s.date, s.risk_score, i.issues,
       r.id IS NOT NULL AS is_spike, r.spike_severity
FROM ({{score_operations}}) s
JOIN ({{issue_tags}}) i ON i.id = s.id
LEFT JOIN ({{detect_spikes_wide_window}}) r ON r.id = s.id
WHERE s.risk_score > 70 OR r.id IS NOT NULL
