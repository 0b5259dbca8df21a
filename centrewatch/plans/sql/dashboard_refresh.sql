WITH s AS {{score_operations}}
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE risk_score > 70) AS BIGINT) AS high_risk_rows,
       CAST(count(*) FILTER (WHERE bio_update > 50) AS BIGINT) AS high_bio_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM {{detect_spikes}}) AS spike_rows
FROM s
