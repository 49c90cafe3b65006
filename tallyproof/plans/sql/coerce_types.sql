WITH records AS $parsed_records
SELECT
    row_id, batch_id,
    coalesce(COLUMNS(['record_id', 'employee_id', 'employee_name']), '') AS '\0',
    nullif(campus, '') AS campus,
    coalesce(COLUMNS(['department', 'pay_period_end']), '') AS '\0',
    hours_worked, hourly_rate, calculated_pay,
    coalesce(COLUMNS(['pay_status', 'submitted_date', 'approved_date', 'supervisor_id']), '') AS '\0'
FROM records
WHERE batch_id NOT IN (SELECT batch_id FROM records WHERE bad_fields <> '')
