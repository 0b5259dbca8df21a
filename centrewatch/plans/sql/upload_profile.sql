SELECT u.file_id, CAST(count(DISTINCT r.line_no) AS BIGINT) AS rows, CAST(count(DISTINCT r."OperatorID") AS BIGINT) AS operators,
       min(r."Date" COLLATE "binary") AS min_date, max(r."Date" COLLATE "binary") AS max_date
FROM upload_files u LEFT JOIN report_lines r ON r.file_id = u.file_id
GROUP BY u.file_id
