SELECT * FROM {{validate_report}}
