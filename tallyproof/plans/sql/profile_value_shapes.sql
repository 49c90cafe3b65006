SELECT
    column_name,
    text.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Z]', 'A', 'g').regexp_replace('[a-z]', 'a', 'g') AS shape,
    count(*) AS row_count,
    min(row_id) AS first_row_id
FROM timesheets UNPIVOT (
    text FOR column_name IN (record_id, employee_id, supervisor_id, pay_period_end, submitted_date, approved_date)
)
GROUP BY ALL
