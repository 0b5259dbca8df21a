WITH s AS {{detect_spikes}},
r AS (SELECT pincode, count(*) AS rows FROM {{_analysis_operations}} GROUP BY pincode)
SELECT s.pincode, CAST(r.rows AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS spikes, count(*) / r.rows AS spike_rate,
       min(s.date) AS first_spike, max(s.date) AS last_spike, max(s.spike_severity) AS max_severity,
       CAST(count(DISTINCT s.operator_id) AS BIGINT) AS operators
FROM s JOIN r USING (pincode) GROUP BY s.pincode, r.rows
