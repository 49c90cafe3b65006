SELECT
    row_id,
    record_id, employee_id, employee_name, campus, department, pay_period_end, hours_worked, hourly_rate,
    calculated_pay, pay_status, submitted_date, approved_date, supervisor_id,
    (approved_day >= submitted_day) IS TRUE AS approval_sequence_valid
FROM $typed_timesheets
