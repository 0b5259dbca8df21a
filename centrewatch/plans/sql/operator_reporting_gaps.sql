-- Days without a row, as islands of consecutive dates, per operator.
WITH seen AS (SELECT DISTINCT lower(trim(operator_id)) AS operator_id, date FROM operations),
spans AS (SELECT operator_id, min(date) AS first_date FROM seen GROUP BY operator_id),
calendar AS (
  SELECT operator_id, CAST(unnest(generate_series(first_date, (SELECT max(date) FROM operations), INTERVAL 1 DAY)) AS DATE) AS date FROM spans
),
silent AS (SELECT * FROM calendar ANTI JOIN seen USING (operator_id, date)),
islands AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY operator_id ORDER BY date) AS INTEGER) AS island FROM silent)
SELECT operator_id, min(date) AS gap_start, max(date) AS gap_end, CAST(count(*) AS INTEGER) AS days,
       max(date) < (SELECT max(date) FROM operations) AS resumed
FROM islands GROUP BY operator_id, island
