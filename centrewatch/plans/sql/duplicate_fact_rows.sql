SELECT operator_id, pincode, state, date, enrol_adult, enrol_child, bio_update, demo_update,
       CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT upload_batch_id) AS BIGINT) AS batches,
       min(id) AS first_id, list_sort(list(id)) AS ids
FROM operations
GROUP BY operator_id, pincode, state, date, enrol_adult, enrol_child, bio_update, demo_update
HAVING count(*) > 1
