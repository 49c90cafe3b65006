SELECT row_id, record_id, employee_id, campus FROM $row_findings WHERE check_name = 'invalid_campus_code'
