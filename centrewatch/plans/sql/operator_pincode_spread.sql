WITH v AS {{_analysis_operations}},
c AS (SELECT operator_id, pincode, count(*) AS n FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY operator_id ORDER BY n DESC, pincode) AS rk,
             count(*) OVER (PARTITION BY operator_id) AS pincodes, sum(n) OVER (PARTITION BY operator_id) AS rows FROM c),
s AS (SELECT operator_id, count(DISTINCT state) AS states FROM v GROUP BY ALL)
SELECT r.operator_id, CAST(rows AS BIGINT) AS rows, CAST(pincodes AS BIGINT) AS pincodes, CAST(s.states AS BIGINT) AS states,
       pincode AS top_pincode, n / rows AS top_share
FROM r JOIN s USING (operator_id) WHERE rk = 1
