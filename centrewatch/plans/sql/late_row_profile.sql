WITH l AS (SELECT *, CAST(date_diff('day', date, CAST(timezone('UTC', created_at) AS DATE)) AS INTEGER) AS lag_days
           FROM operations WHERE created_at IS NOT NULL)
SELECT upload_batch_id, CAST(count(*) AS BIGINT) AS rows, min(lag_days) AS min_lag, max(lag_days) AS max_lag,
       CAST(count(*) FILTER (WHERE lag_days > 7) AS BIGINT) AS late_rows, min(date) AS min_date, max(date) AS max_date
FROM l GROUP BY upload_batch_id
