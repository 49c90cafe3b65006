SELECT
    row_id,
    record_id, employee_id, employee_name, campus, department, pay_period_end, hours_worked, hourly_rate,
    calculated_pay, pay_status, submitted_date, approved_date, supervisor_id,
    batch_id, sent_at
FROM $typed_timesheets
