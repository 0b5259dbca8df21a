WITH d AS (SELECT pincode, date, count(*) AS n, max(spike_severity) AS m FROM {{detect_spikes}} GROUP BY pincode, date),
i AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY pincode ORDER BY date) AS INTEGER) AS island FROM d)
SELECT pincode, min(date) AS start_date, max(date) AS end_date,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS days, CAST(sum(n) AS BIGINT) AS spikes, max(m) AS max_severity
FROM i GROUP BY pincode, island
