SELECT
    row_id, record_id, employee_id,
    first(row_id) OVER same_work AS original_row_id,
    first(record_id) OVER same_work AS original_record_id
FROM $typed_timesheets
WHERE record_id <> '' AND employee_id <> '' AND campus <> '' AND department <> '' AND pay_period_end <> ''
    AND hours_worked IS NOT NULL
WINDOW same_work AS (PARTITION BY employee_id, campus, department, pay_period_end, hours_worked ORDER BY row_id)
QUALIFY record_id <> original_record_id
