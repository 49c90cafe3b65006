SELECT
    row_id, employee_id, pay_period_end, hourly_rate,
    lag(row_id) OVER same_job AS previous_row_id,
    lag(hourly_rate) OVER same_job AS previous_rate
FROM $typed_timesheets
WHERE isfinite(hourly_rate) AND hourly_rate > 0 AND pay_day IS NOT NULL
    AND employee_id <> '' AND campus <> '' AND department <> ''
WINDOW same_job AS (PARTITION BY employee_id, campus, department ORDER BY pay_day, row_id)
QUALIFY hourly_rate > 1.25 * previous_rate OR hourly_rate < 0.75 * previous_rate
