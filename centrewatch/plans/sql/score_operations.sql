-- Every stored fact scored with the five rules against its state baseline.
WITH v AS (SELECT *, enrol_adult + enrol_child + bio_update AS total_activity FROM {{_analysis_operations}}),
b AS (
  SELECT state,
         max(robust_avg) FILTER (WHERE metric = 'enrol_adult') AS state_avg_enrol_adult,
         max(std) FILTER (WHERE metric = 'enrol_adult') AS state_std_enrol_adult,
         max(robust_avg) FILTER (WHERE metric = 'enrol_child') AS state_avg_enrol_child,
         max(std) FILTER (WHERE metric = 'enrol_child') AS state_std_enrol_child,
         max(robust_avg) FILTER (WHERE metric = 'bio_update') AS state_avg_bio_update,
         max(std) FILTER (WHERE metric = 'bio_update') AS state_std_bio_update,
         max(robust_avg) FILTER (WHERE metric = 'total_activity') AS avg_ta,
         max(std) FILTER (WHERE metric = 'total_activity') AS std_ta
  FROM {{_state_baselines}} GROUP BY state
),
s AS (
  SELECT v.id, v.operator_id, v.pincode, v.state, v.date, v.enrol_adult, v.enrol_child, v.bio_update, v.demo_update,
         b.state_avg_enrol_adult, b.state_std_enrol_adult, b.state_avg_enrol_child, b.state_std_enrol_child,
         b.state_avg_bio_update, b.state_std_bio_update,
         v.enrol_adult / (v.enrol_child + 1.0) AS ratio_score,
         CASE WHEN b.state_std_enrol_adult > 0 THEN abs((v.enrol_adult - b.state_avg_enrol_adult) / b.state_std_enrol_adult) ELSE 0.0 END AS deviation_score,
         (v.bio_update > 50 AND v.demo_update = 0) AS is_ghost_pattern,
         v.total_activity,
         CASE WHEN b.std_ta > 0 THEN (v.total_activity - b.avg_ta) / b.std_ta ELSE 0.0 END AS activity_z_score
  FROM v JOIN b ON v.state = b.state
),
r AS (
  SELECT *, least(100.0,
           CASE WHEN ratio_score > 2 THEN 30 ELSE 0 END + CASE WHEN is_ghost_pattern THEN 40 ELSE 0 END
         + CASE WHEN deviation_score > 2 THEN 30 ELSE 0 END + CASE WHEN abs(activity_z_score) > 2 THEN 20 ELSE 0 END
         + CASE WHEN enrol_adult > 100 AND enrol_child = 0 THEN 15 ELSE 0 END) AS risk_score
  FROM s
)
SELECT *, CASE WHEN risk_score >= 0 AND risk_score <= 30 THEN 'Low'
               WHEN risk_score > 30 AND risk_score <= 60 THEN 'Medium'
               WHEN risk_score > 60 AND risk_score <= 100 THEN 'High' END AS risk_level
FROM r
