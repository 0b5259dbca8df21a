WITH v AS (SELECT state, date_trunc('month', date)::DATE AS month, CAST(enrol_adult AS DOUBLE) AS x FROM {{_analysis_operations}}),
q AS (SELECT state, month, count(*) AS n, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.75) AS p75,
             avg(x) AS mean, stddev_samp(x) AS std FROM v GROUP BY state, month)
SELECT q.state, q.month, CAST(q.n AS BIGINT) AS rows,
       coalesce(avg(v.x) FILTER (WHERE v.x BETWEEN q.p25 - 1.5 * (q.p75 - q.p25) AND q.p75 + 1.5 * (q.p75 - q.p25)), q.mean) AS robust_avg,
       CASE WHEN q.n > 1 THEN q.std END AS std
FROM q JOIN v ON v.state = q.state AND v.month = q.month
GROUP BY q.state, q.month, q.n, q.p25, q.p75, q.mean, q.std
