WITH winners AS $winning_corrections
SELECT
    'stored' AS origin, row_id AS origin_id,
    record_id, employee_id, employee_name, campus, department, pay_period_end, hours_worked, hourly_rate,
    calculated_pay, pay_status, submitted_date, approved_date, supervisor_id
FROM $typed_timesheets ANTI JOIN winners USING (record_id)
UNION ALL
SELECT
    'correction', correction_id,
    record_id, employee_id, employee_name, campus, department, pay_period_end, hours_worked, hourly_rate,
    calculated_pay, pay_status, submitted_date, approved_date, supervisor_id
FROM winners
WHERE change_type = 'replace'
