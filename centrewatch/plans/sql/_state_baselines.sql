-- Per analysis state and metric: fenced mean (inclusive IQR fences) and
-- sample std of all values.
WITH v AS (SELECT *, enrol_adult + enrol_child + bio_update AS total_activity FROM {{_analysis_operations}}),
long AS (
  SELECT state, 'enrol_adult' AS metric, CAST(enrol_adult AS DOUBLE) AS value FROM v
  UNION ALL SELECT state, 'enrol_child', CAST(enrol_child AS DOUBLE) FROM v
  UNION ALL SELECT state, 'bio_update', CAST(bio_update AS DOUBLE) FROM v
  UNION ALL SELECT state, 'total_activity', CAST(total_activity AS DOUBLE) FROM v
),
q AS (
  SELECT state, metric,
         quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75,
         count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std
  FROM long GROUP BY state, metric
)
SELECT q.state, q.metric, q.p25, q.p75, q.p75 - q.p25 AS iqr,
       q.p25 - 1.5 * (q.p75 - q.p25) AS lower_fence, q.p75 + 1.5 * (q.p75 - q.p25) AS upper_fence,
       coalesce(avg(l.value) FILTER (WHERE l.value BETWEEN q.p25 - 1.5 * (q.p75 - q.p25) AND q.p75 + 1.5 * (q.p75 - q.p25)), q.mean) AS robust_avg,
       CASE WHEN q.n > 1 THEN q.std END AS std,
       CAST(q.n AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE l.value BETWEEN q.p25 - 1.5 * (q.p75 - q.p25) AND q.p75 + 1.5 * (q.p75 - q.p25)) AS BIGINT) AS kept_rows
FROM q JOIN long l ON l.state = q.state AND l.metric = q.metric
GROUP BY q.state, q.metric, q.p25, q.p75, q.n, q.mean, q.std
