SELECT
    row_id, record_id, employee_id, hours_worked,
    if(hours_worked > 0, 'exceeds_realistic_cap', 'negative_or_zero') AS issue_type
FROM $row_findings
WHERE check_name = 'hours_worked_out_of_range'
