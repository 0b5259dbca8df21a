SELECT file_id,
       list_filter(['OperatorID', 'Date', 'State', 'Pincode', 'Adult_Enrolment', 'Child_Enrolment', 'Bio_Update', 'Demo_Update'],
                   lambda x: NOT list_contains(string_split(header, ','), x)) AS missing,
       list_filter(string_split(header, ','),
                   lambda x: NOT list_contains(['OperatorID', 'Date', 'State', 'Pincode', 'Adult_Enrolment', 'Child_Enrolment', 'Bio_Update', 'Demo_Update'], x)) AS extra,
       len(list_filter(['Date', 'State', 'Pincode', 'Adult_Enrolment', 'Child_Enrolment', 'Bio_Update', 'Demo_Update'],
                       lambda x: NOT list_contains(string_split(header, ','), x))) = 0 AS analysis_ok
FROM upload_files WHERE header IS NOT NULL
