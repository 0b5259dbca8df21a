SELECT id, date, pincode, state, operator_id, bio_update, rolling_mean, rolling_std, spike_z_score,
       (bio_update - rolling_mean) / rolling_mean * 100 AS spike_severity
FROM {{_rolling_7}} WHERE is_spike
