WITH s AS {{score_operations}},
sp AS (SELECT date, count(*) AS n FROM {{detect_spikes}} GROUP BY date)
SELECT s.date, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE risk_score > 70) AS BIGINT) AS high_risk_rows,
       CAST(count(*) FILTER (WHERE bio_update > 50) AS BIGINT) AS high_bio_rows,
       CAST(coalesce(max(sp.n), 0) AS BIGINT) AS spike_rows
FROM s LEFT JOIN sp USING (date) GROUP BY s.date
