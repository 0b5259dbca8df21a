-- Rolling statistics with the 14-row window and z threshold 3.
SELECT *, (bio_update - rolling_mean) / rolling_std AS spike_z_score,
       ((bio_update - rolling_mean) / rolling_std > 3 AND bio_update > 1.5 * rolling_mean) AS is_spike
FROM (SELECT id, pincode, state, operator_id, date, bio_update,
             avg(bio_update) OVER w AS rolling_mean,
             coalesce(nullif(stddev_samp(bio_update) OVER w, 0), 1) AS rolling_std
      FROM {{_analysis_operations}}
      WINDOW w AS (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
