SELECT date, CAST(sum(bio_update) AS BIGINT) AS bio_update, CAST(sum(enrol_adult) AS BIGINT) AS enrol_adult
FROM operations GROUP BY date ORDER BY date
