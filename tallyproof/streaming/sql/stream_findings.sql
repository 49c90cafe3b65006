SELECT row_id, check_name, record_id, employee_id, campus FROM $row_findings
