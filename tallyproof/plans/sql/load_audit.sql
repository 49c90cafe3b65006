SELECT 'timesheets' AS table_name, count(*) AS row_count FROM timesheets
UNION ALL SELECT 'timesheet_raw', count(*) FROM timesheet_raw
UNION ALL SELECT 'timesheet_corrections', count(*) FROM timesheet_corrections
UNION ALL SELECT 'upload_files', count(*) FROM upload_files
UNION ALL SELECT 'valid_campuses', count(*) FROM valid_campuses
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'supervisors', count(*) FROM supervisors
UNION ALL SELECT 'wage_floors', count(*) FROM wage_floors
UNION ALL SELECT 'expectation_rules', count(*) FROM expectation_rules
