SELECT
    row_id,
    record_id, employee_id, employee_name, campus, department, pay_period_end, hours_worked, hourly_rate,
    calculated_pay, pay_status, submitted_date, approved_date, supervisor_id,
    (abs(gap) <= 0.02) IS TRUE AS pay_reconciles
FROM $typed_timesheets
