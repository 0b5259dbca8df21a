SELECT id, date, pincode, bio_update, rolling_mean, spike_z_score, spike_severity FROM {{detect_spikes}}
