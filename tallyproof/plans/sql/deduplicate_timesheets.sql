SELECT
    row_id,
    record_id, employee_id, employee_name, campus, department, pay_period_end, hours_worked, hourly_rate,
    calculated_pay, pay_status, submitted_date, approved_date, supervisor_id,
    if(record_id <> '', count(*) OVER (PARTITION BY record_id) - 1, 0) AS dropped_rows
FROM $typed_timesheets
QUALIFY coalesce(record_id, '') = ''
    OR row_number() OVER (PARTITION BY record_id ORDER BY sent_at DESC NULLS LAST, row_id DESC) = 1
