-- Spike counts for windows 3 to 21 and thresholds 2, 2.5 and 3.
WITH r AS (SELECT bio_update,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS m3,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0), 1) AS s3,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS m4,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 3 PRECEDING AND CURRENT ROW), 0), 1) AS s4,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS m5,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0), 1) AS s5,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS m6,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 5 PRECEDING AND CURRENT ROW), 0), 1) AS s6,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m7,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0), 1) AS s7,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS m8,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 7 PRECEDING AND CURRENT ROW), 0), 1) AS s8,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS m9,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 8 PRECEDING AND CURRENT ROW), 0), 1) AS s9,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS m10,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0), 1) AS s10,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS m11,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 10 PRECEDING AND CURRENT ROW), 0), 1) AS s11,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS m12,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 11 PRECEDING AND CURRENT ROW), 0), 1) AS s12,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS m13,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 12 PRECEDING AND CURRENT ROW), 0), 1) AS s13,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS m14,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), 0), 1) AS s14,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS m15,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 14 PRECEDING AND CURRENT ROW), 0), 1) AS s15,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 15 PRECEDING AND CURRENT ROW) AS m16,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 15 PRECEDING AND CURRENT ROW), 0), 1) AS s16,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 16 PRECEDING AND CURRENT ROW) AS m17,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 16 PRECEDING AND CURRENT ROW), 0), 1) AS s17,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 17 PRECEDING AND CURRENT ROW) AS m18,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 17 PRECEDING AND CURRENT ROW), 0), 1) AS s18,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 18 PRECEDING AND CURRENT ROW) AS m19,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 18 PRECEDING AND CURRENT ROW), 0), 1) AS s19,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m20,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0), 1) AS s20,
       avg(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS m21,
       coalesce(nullif(stddev_samp(bio_update) OVER (PARTITION BY pincode ORDER BY date, state, id ROWS BETWEEN 20 PRECEDING AND CURRENT ROW), 0), 1) AS s21
  FROM {{_analysis_operations}})
SELECT 3 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m3) / s3 > 2.0 AND bio_update > 1.5 * m3) AS BIGINT) AS spikes, false AS reachable FROM r
UNION ALL
SELECT 3 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m3) / s3 > 2.5 AND bio_update > 1.5 * m3) AS BIGINT) AS spikes, false AS reachable FROM r
UNION ALL
SELECT 3 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m3) / s3 > 3.0 AND bio_update > 1.5 * m3) AS BIGINT) AS spikes, false AS reachable FROM r
UNION ALL
SELECT 4 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m4) / s4 > 2.0 AND bio_update > 1.5 * m4) AS BIGINT) AS spikes, false AS reachable FROM r
UNION ALL
SELECT 4 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m4) / s4 > 2.5 AND bio_update > 1.5 * m4) AS BIGINT) AS spikes, false AS reachable FROM r
UNION ALL
SELECT 4 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m4) / s4 > 3.0 AND bio_update > 1.5 * m4) AS BIGINT) AS spikes, false AS reachable FROM r
UNION ALL
SELECT 5 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m5) / s5 > 2.0 AND bio_update > 1.5 * m5) AS BIGINT) AS spikes, false AS reachable FROM r
UNION ALL
SELECT 5 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m5) / s5 > 2.5 AND bio_update > 1.5 * m5) AS BIGINT) AS spikes, false AS reachable FROM r
UNION ALL
SELECT 5 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m5) / s5 > 3.0 AND bio_update > 1.5 * m5) AS BIGINT) AS spikes, false AS reachable FROM r
UNION ALL
SELECT 6 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m6) / s6 > 2.0 AND bio_update > 1.5 * m6) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 6 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m6) / s6 > 2.5 AND bio_update > 1.5 * m6) AS BIGINT) AS spikes, false AS reachable FROM r
UNION ALL
SELECT 6 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m6) / s6 > 3.0 AND bio_update > 1.5 * m6) AS BIGINT) AS spikes, false AS reachable FROM r
UNION ALL
SELECT 7 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m7) / s7 > 2.0 AND bio_update > 1.5 * m7) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 7 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m7) / s7 > 2.5 AND bio_update > 1.5 * m7) AS BIGINT) AS spikes, false AS reachable FROM r
UNION ALL
SELECT 7 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m7) / s7 > 3.0 AND bio_update > 1.5 * m7) AS BIGINT) AS spikes, false AS reachable FROM r
UNION ALL
SELECT 8 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m8) / s8 > 2.0 AND bio_update > 1.5 * m8) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 8 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m8) / s8 > 2.5 AND bio_update > 1.5 * m8) AS BIGINT) AS spikes, false AS reachable FROM r
UNION ALL
SELECT 8 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m8) / s8 > 3.0 AND bio_update > 1.5 * m8) AS BIGINT) AS spikes, false AS reachable FROM r
UNION ALL
SELECT 9 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m9) / s9 > 2.0 AND bio_update > 1.5 * m9) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 9 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m9) / s9 > 2.5 AND bio_update > 1.5 * m9) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 9 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m9) / s9 > 3.0 AND bio_update > 1.5 * m9) AS BIGINT) AS spikes, false AS reachable FROM r
UNION ALL
SELECT 10 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m10) / s10 > 2.0 AND bio_update > 1.5 * m10) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 10 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m10) / s10 > 2.5 AND bio_update > 1.5 * m10) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 10 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m10) / s10 > 3.0 AND bio_update > 1.5 * m10) AS BIGINT) AS spikes, false AS reachable FROM r
UNION ALL
SELECT 11 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m11) / s11 > 2.0 AND bio_update > 1.5 * m11) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 11 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m11) / s11 > 2.5 AND bio_update > 1.5 * m11) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 11 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m11) / s11 > 3.0 AND bio_update > 1.5 * m11) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 12 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m12) / s12 > 2.0 AND bio_update > 1.5 * m12) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 12 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m12) / s12 > 2.5 AND bio_update > 1.5 * m12) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 12 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m12) / s12 > 3.0 AND bio_update > 1.5 * m12) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 13 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m13) / s13 > 2.0 AND bio_update > 1.5 * m13) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 13 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m13) / s13 > 2.5 AND bio_update > 1.5 * m13) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 13 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m13) / s13 > 3.0 AND bio_update > 1.5 * m13) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 14 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m14) / s14 > 2.0 AND bio_update > 1.5 * m14) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 14 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m14) / s14 > 2.5 AND bio_update > 1.5 * m14) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 14 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m14) / s14 > 3.0 AND bio_update > 1.5 * m14) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 15 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m15) / s15 > 2.0 AND bio_update > 1.5 * m15) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 15 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m15) / s15 > 2.5 AND bio_update > 1.5 * m15) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 15 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m15) / s15 > 3.0 AND bio_update > 1.5 * m15) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 16 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m16) / s16 > 2.0 AND bio_update > 1.5 * m16) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 16 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m16) / s16 > 2.5 AND bio_update > 1.5 * m16) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 16 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m16) / s16 > 3.0 AND bio_update > 1.5 * m16) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 17 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m17) / s17 > 2.0 AND bio_update > 1.5 * m17) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 17 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m17) / s17 > 2.5 AND bio_update > 1.5 * m17) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 17 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m17) / s17 > 3.0 AND bio_update > 1.5 * m17) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 18 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m18) / s18 > 2.0 AND bio_update > 1.5 * m18) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 18 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m18) / s18 > 2.5 AND bio_update > 1.5 * m18) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 18 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m18) / s18 > 3.0 AND bio_update > 1.5 * m18) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 19 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m19) / s19 > 2.0 AND bio_update > 1.5 * m19) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 19 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m19) / s19 > 2.5 AND bio_update > 1.5 * m19) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 19 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m19) / s19 > 3.0 AND bio_update > 1.5 * m19) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 20 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m20) / s20 > 2.0 AND bio_update > 1.5 * m20) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 20 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m20) / s20 > 2.5 AND bio_update > 1.5 * m20) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 20 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m20) / s20 > 3.0 AND bio_update > 1.5 * m20) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 21 AS window, 2.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m21) / s21 > 2.0 AND bio_update > 1.5 * m21) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 21 AS window, 2.5 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m21) / s21 > 2.5 AND bio_update > 1.5 * m21) AS BIGINT) AS spikes, true AS reachable FROM r
UNION ALL
SELECT 21 AS window, 3.0 AS z_threshold, CAST(count(*) FILTER (WHERE (bio_update - m21) / s21 > 3.0 AND bio_update > 1.5 * m21) AS BIGINT) AS spikes, true AS reachable FROM r
