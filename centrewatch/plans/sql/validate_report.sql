WITH m AS (
  SELECT file_id, header,
         list_filter(['OperatorID', 'Date', 'State', 'Pincode', 'Adult_Enrolment', 'Child_Enrolment', 'Bio_Update', 'Demo_Update'],
                     lambda x: NOT list_contains(string_split(header, ','), x)) AS missing
  FROM upload_files
),
v AS (
  SELECT m.file_id,
         CASE WHEN header IS NULL THEN 'Read error'
              WHEN len(missing) > 0 THEN 'Missing columns: ' || array_to_string(missing, ', ')
              WHEN coalesce(l.null_op, false) THEN 'Column ''OperatorID'' contains null values'
              WHEN coalesce(l.null_date, false) THEN 'Column ''Date'' contains null values'
              WHEN coalesce(l.null_state, false) THEN 'Column ''State'' contains null values'
              WHEN coalesce(l.bad_date, false) THEN 'Date column format invalid. Use YYYY-MM-DD'
              ELSE 'Validation passed' END AS message,
         CAST(coalesce(l.lines, 0) AS BIGINT) AS lines
  FROM m LEFT JOIN {{_line_checks}} l ON l.file_id = m.file_id
)
SELECT file_id, message = 'Validation passed' AS is_valid, message FROM v
