SELECT
    nullif(COLUMNS('^(record_id|employee_.*|campus|department|pay_period_end)'), '') AS '\1',
    hours_worked, hourly_rate, calculated_pay,
    nullif(COLUMNS('^(pay_status|.*_date|supervisor_id)'), '') AS '\1'
FROM $typed_timesheets
