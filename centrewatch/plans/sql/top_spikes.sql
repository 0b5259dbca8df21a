SELECT CAST(row_number() OVER (ORDER BY spike_severity DESC, date, state, id) AS INTEGER) AS rank,
       id, date, pincode, state, bio_update, rolling_mean, spike_severity
FROM {{detect_spikes}}
ORDER BY spike_severity DESC, date, state, id LIMIT 10
