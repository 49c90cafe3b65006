SELECT row_id, check_name, record_id, employee_id, batch_id FROM $row_findings
UNION ALL
SELECT row_id, 'duplicate_record_id', record_id, employee_id, batch_id
FROM timesheets
QUALIFY count(*) OVER (PARTITION BY record_id) > 1
