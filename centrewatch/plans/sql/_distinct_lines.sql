SELECT DISTINCT * FROM report_lines
