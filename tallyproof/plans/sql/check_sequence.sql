SELECT row_id, record_id, employee_id, submitted_date, approved_date, approved_day - submitted_day AS days_variance
FROM $row_findings
WHERE check_name = 'approved_before_submitted'
