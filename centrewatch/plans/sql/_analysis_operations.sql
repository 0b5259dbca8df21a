-- Stored facts in the analysis view: names lose < > " ' ; & | ` $ and keep
-- 100 characters; the postal code becomes a non-negative bigint (0 for junk).
SELECT id,
       substring(regexp_replace(operator_id, '[<>"'';&|`$]', '', 'g'), 1, 100) AS operator_id,
       CASE
         WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN greatest(coalesce(try_cast(p AS BIGINT), 0), 0)
         WHEN regexp_full_match(p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND try_cast(p AS DOUBLE) > 0 AND try_cast(p AS DOUBLE) < 9.2e18
           THEN CAST(trunc(try_cast(p AS DOUBLE)) AS BIGINT)
         ELSE 0
       END AS pincode,
       substring(regexp_replace(state, '[<>"'';&|`$]', '', 'g'), 1, 100) AS state,
       date, enrol_adult, enrol_child, bio_update, demo_update, upload_batch_id, created_at
FROM (SELECT *,
             regexp_replace(pincode, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS p
      FROM operations)
