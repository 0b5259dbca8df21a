WITH p AS (
  SELECT pincode, count(*) FILTER (WHERE bio_update > 50 AND demo_update = 0) AS ghost_rows, count(*) AS rows,
         count(DISTINCT operator_id) FILTER (WHERE bio_update > 50 AND demo_update = 0) AS operators
  FROM {{_analysis_operations}} GROUP BY pincode HAVING ghost_rows >= 1
)
SELECT CAST(row_number() OVER (ORDER BY ghost_rows DESC, pincode) AS INTEGER) AS rank, pincode,
       CAST(ghost_rows AS BIGINT) AS ghost_rows, CAST(rows AS BIGINT) AS rows, ghost_rows / rows AS ghost_share,
       CAST(operators AS BIGINT) AS operators
FROM p ORDER BY ghost_rows DESC, pincode LIMIT 20
