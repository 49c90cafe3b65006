SELECT row_id, record_id, employee_id, pay_status FROM $row_findings WHERE check_name = 'invalid_pay_status'
