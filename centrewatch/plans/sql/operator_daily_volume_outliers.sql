WITH days AS (
  SELECT operator_id, date, CAST(sum(enrol_adult + enrol_child + bio_update) AS BIGINT) AS activity
  FROM {{_analysis_operations}} GROUP BY ALL
),
trailed AS (
  SELECT *, avg(activity) OVER w AS trailing_mean, coalesce(nullif(stddev_samp(activity) OVER w, 0), 1) AS trailing_std
  FROM days WINDOW w AS (PARTITION BY operator_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT *, (activity - trailing_mean) / trailing_std AS z_score
FROM trailed WHERE (activity - trailing_mean) / trailing_std > 3 AND activity > 1.5 * trailing_mean
