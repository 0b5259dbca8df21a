SELECT id, pincode, date, bio_update, rolling_mean, rolling_std, spike_z_score, is_spike,
       CASE WHEN is_spike THEN (bio_update - rolling_mean) / rolling_mean * 100 ELSE 0.0 END AS spike_severity
FROM {{_rolling_7}}
