WITH latest AS (
    FROM $typed_timesheets
    QUALIFY coalesce(record_id, '') = '' OR row_id = max(row_id) OVER (PARTITION BY record_id)
)
SELECT
    employee_id, pay_period_end,
    round(sum(hours_worked), 6) AS total_hours, count(*) AS record_count, count(DISTINCT campus) AS campus_count
FROM latest
WHERE hours_worked > 0 AND hours_worked <= 40 AND employee_id <> '' AND pay_period_end <> ''
GROUP BY ALL
HAVING total_hours > 40
