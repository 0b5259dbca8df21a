WITH v AS (
  SELECT m.file_id,
         CASE WHEN header IS NULL THEN 'Read error'
              WHEN len(missing) > 0 THEN 'Missing columns: ' || array_to_string(missing, ', ')
              WHEN coalesce(l.null_op, false) THEN 'Column ''OperatorID'' contains null values'
              WHEN coalesce(l.null_date, false) THEN 'Column ''Date'' contains null values'
              WHEN coalesce(l.null_state, false) THEN 'Column ''State'' contains null values'
              WHEN coalesce(l.bad_date, false) THEN 'Date column format invalid. Use YYYY-MM-DD'
              ELSE 'Validation passed' END AS vmsg,
         CAST(coalesce(l.lines, 0) AS BIGINT) AS lines
  FROM (SELECT file_id, header,
               list_filter(['OperatorID', 'Date', 'State', 'Pincode', 'Adult_Enrolment', 'Child_Enrolment', 'Bio_Update', 'Demo_Update'],
                           lambda x: NOT list_contains(string_split(header, ','), x)) AS missing
        FROM upload_files) m
  LEFT JOIN {{_line_checks}} l ON l.file_id = m.file_id
),
s AS (SELECT file_id, count(*) AS stored FROM {{ingest_clean_lines}} GROUP BY file_id),
f AS (
  SELECT u.file_id, u.batch_id, v.vmsg, v.lines, coalesce(s.stored, 0) AS stored,
         EXISTS (SELECT 1 FROM batch_metadata b WHERE b.batch_id = u.batch_id AND b.status = 'completed') AS done,
         EXISTS (SELECT 1 FROM upload_files e WHERE e.batch_id = u.batch_id
                 AND (e.uploaded_at < u.uploaded_at OR (e.uploaded_at = u.uploaded_at AND e.file_id < u.file_id))) AS used
  FROM upload_files u JOIN v ON v.file_id = u.file_id LEFT JOIN s ON s.file_id = u.file_id
)
SELECT file_id, batch_id,
       CASE WHEN vmsg <> 'Validation passed' THEN 'invalid' WHEN done OR used OR lines = 0 THEN 'refused' ELSE 'completed' END AS outcome,
       CASE WHEN vmsg <> 'Validation passed' THEN vmsg WHEN done THEN 'Batch id already completed'
            WHEN used THEN 'Batch id already used' WHEN lines = 0 THEN 'Cannot insert empty DataFrame'
            ELSE 'Successfully inserted ' || stored || ' records' END AS message,
       CAST(CASE WHEN vmsg = 'Validation passed' AND NOT done AND NOT used AND lines > 0 THEN stored ELSE 0 END AS BIGINT) AS records_inserted,
       lines
FROM f
