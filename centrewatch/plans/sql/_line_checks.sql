-- Per file: distinct lines and the "any cell fails" flags of the upload check.
SELECT file_id, count(DISTINCT line_no) AS lines,
       bool_or("OperatorID" IS NULL) AS null_op, bool_or("Date" IS NULL) AS null_date, bool_or("State" IS NULL) AS null_state,
       bool_or("Date" IS NOT NULL AND NOT (
         regexp_full_match("Date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?')
         AND coalesce(try_strptime("Date", '%Y-%m-%d'), try_strptime("Date", '%Y-%m-%d %H:%M:%S')) IS NOT NULL)) AS bad_date
FROM report_lines GROUP BY file_id
