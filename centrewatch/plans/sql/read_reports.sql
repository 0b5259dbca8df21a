SELECT DISTINCT file_id, line_no, "OperatorID" AS operator_id, "Date" AS date, "State" AS state, "Pincode" AS pincode,
       "Adult_Enrolment" AS enrol_adult, "Child_Enrolment" AS enrol_child, "Bio_Update" AS bio_update, "Demo_Update" AS demo_update
FROM report_lines r
WHERE NOT EXISTS (SELECT 1 FROM upload_files u WHERE u.file_id = r.file_id AND u.header IS NULL)
