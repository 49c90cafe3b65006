SELECT row_id, record_id, employee_id, campus, hourly_rate
FROM $row_findings
WHERE check_name = 'missing_required_field'
