SELECT row_id, record_id, employee_id, hourly_rate
FROM $row_findings
WHERE check_name = 'hourly_rate_below_minimum_wage'
