WITH p AS (
  SELECT CASE WHEN regexp_full_match(details, 'Batch (.+): ([0-9]+) records') THEN 'insert'
              WHEN regexp_full_match(details, 'Deleted batch (.+): ([0-9]+) records') THEN 'delete' END AS kind,
         CASE WHEN regexp_full_match(details, 'Batch (.+): ([0-9]+) records')
              THEN regexp_extract(details, '^Batch (.+): ([0-9]+) records$', 1)
              ELSE regexp_extract(details, '^Deleted batch (.+): ([0-9]+) records$', 1) END AS batch_id,
         CASE WHEN regexp_full_match(details, 'Batch (.+): ([0-9]+) records')
              THEN try_cast(regexp_extract(details, '^Batch (.+): ([0-9]+) records$', 2) AS BIGINT)
              ELSE try_cast(regexp_extract(details, '^Deleted batch (.+): ([0-9]+) records$', 2) AS BIGINT) END AS n
  FROM audit_log
),
g AS (
  SELECT batch_id, count(*) FILTER (WHERE kind = 'insert') AS inserts, count(*) FILTER (WHERE kind = 'delete') AS deletes,
         coalesce(sum(n) FILTER (WHERE kind = 'insert'), 0) AS inserted_records,
         coalesce(sum(n) FILTER (WHERE kind = 'delete'), 0) AS deleted_records
  FROM p WHERE kind IS NOT NULL GROUP BY batch_id
)
SELECT g.batch_id, CAST(inserts AS BIGINT) AS inserts, CAST(deletes AS BIGINT) AS deletes,
       CAST(inserted_records AS BIGINT) AS inserted_records, CAST(deleted_records AS BIGINT) AS deleted_records,
       EXISTS (SELECT 1 FROM batch_metadata b WHERE b.batch_id = g.batch_id) AS in_ledger,
       (SELECT CAST(count(*) AS BIGINT) FROM operations o WHERE o.upload_batch_id = g.batch_id) AS stored
FROM g
