SELECT file_id, line_no, "OperatorID", "Date", "State", "Pincode", "Adult_Enrolment", "Child_Enrolment", "Bio_Update", "Demo_Update", "Remarks"
FROM (SELECT *, dense_rank() OVER (PARTITION BY file_id ORDER BY line_no) AS r
      FROM (SELECT DISTINCT file_id, line_no, "OperatorID", "Date", "State", "Pincode", "Adult_Enrolment", "Child_Enrolment",
                   "Bio_Update", "Demo_Update", "Remarks" FROM report_lines))
WHERE r <= 10
