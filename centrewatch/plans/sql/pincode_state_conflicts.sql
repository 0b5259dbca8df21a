WITH k AS (
  SELECT pincode,
         lower(regexp_replace(regexp_replace(state, '[<>]', '', 'g'),
               '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS state_key
  FROM operations WHERE regexp_full_match(pincode, '[0-9]+')
),
c AS (SELECT pincode, state_key, count(*) AS n FROM k GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY pincode ORDER BY n DESC, state_key) AS rk,
             count(*) OVER (PARTITION BY pincode) AS states, sum(n) OVER (PARTITION BY pincode) AS rows FROM c)
SELECT pincode, CAST(states AS BIGINT) AS states, CAST(rows AS BIGINT) AS rows, state_key AS top_state, n / rows AS top_share
FROM r WHERE rk = 1 AND states >= 2
