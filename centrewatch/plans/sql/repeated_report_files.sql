-- Files grouped by their exact content: the ordered list of (line_no, cells).
WITH c AS (
  SELECT file_id, list(struct_pack(l := line_no, a := "OperatorID", b := "Date", c := "State", d := "Pincode",
                                   e := "Adult_Enrolment", f := "Child_Enrolment", g := "Bio_Update", h := "Demo_Update") ORDER BY line_no) AS content
  FROM {{_distinct_lines}} GROUP BY file_id
)
SELECT file_id, first_file_id, copies FROM (
  SELECT file_id, min(file_id) OVER (PARTITION BY content) AS first_file_id, count(*) OVER (PARTITION BY content) AS copies FROM c
) WHERE copies > 1
